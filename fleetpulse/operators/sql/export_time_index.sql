-- Distinct instants in the time column of each area's raw exports.
WITH l AS (SELECT DISTINCT file, line_no, line FROM export_lines),
d AS (SELECT f.area_code, a.time_zone, trim(string_split(l.line, ',')[1]) AS tt
      FROM l JOIN export_files f USING (file) LEFT JOIN areas a ON a.area_code = f.area_code
      WHERE suffix(l.file, '_output.csv') AND l.line_no >= 4),
m AS (SELECT *, regexp_extract(tt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?$',
                               ['d', 'hm', 's', 'o']) AS x FROM d),
n AS (SELECT *, CASE WHEN x.d <> '' THEN try_strptime(x.d || ' ' || x.hm || coalesce(nullif(x.s, ''), ':00'),
                                                      '%Y-%m-%d %H:%M:%S') END AS naive FROM m),
p AS (SELECT area_code,
       CASE WHEN naive IS NULL THEN NULL
            WHEN x.o = 'Z' THEN timezone('UTC', naive)
            WHEN x.o <> '' THEN timezone('UTC', naive - (CASE WHEN x.o[1] = '-' THEN -1 ELSE 1 END)
                                 * (CAST(x.o[2:3] AS INT) * INTERVAL 1 HOUR + CAST(x.o[5:6] AS INT) * INTERVAL 1 MINUTE))
            ELSE timezone(time_zone, naive) END AS ts FROM n)
SELECT DISTINCT area_code, ts FROM p WHERE ts IS NOT NULL
