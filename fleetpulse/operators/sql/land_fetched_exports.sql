-- Name, column count and line count of the raw export landed for each fetch window with cells.
WITH d AS (SELECT c.*, a.time_zone, trim(c.time_raw) AS tt FROM fetched_cells c LEFT JOIN areas a USING (area_code)),
m AS (SELECT *, regexp_extract(tt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?$',
                               ['d', 'hm', 's', 'o']) AS x FROM d),
n AS (SELECT *, CASE WHEN x.d <> '' THEN try_strptime(x.d || ' ' || x.hm || coalesce(nullif(x.s, ''), ':00'),
                                                      '%Y-%m-%d %H:%M:%S') END AS naive FROM m),
pc AS (SELECT window_id, pos,
       CASE WHEN naive IS NULL THEN NULL
            WHEN x.o = 'Z' THEN timezone('UTC', naive)
            WHEN x.o <> '' THEN timezone('UTC', naive - (CASE WHEN x.o[1] = '-' THEN -1 ELSE 1 END)
                                 * (CAST(x.o[2:3] AS INT) * INTERVAL 1 HOUR + CAST(x.o[5:6] AS INT) * INTERVAL 1 MINUTE))
            ELSE timezone(time_zone, naive) END AS ts
       FROM n),
s AS (SELECT window_id, count(DISTINCT pos) AS columns, count(DISTINCT ts) AS instants FROM pc GROUP BY window_id)
SELECT w.window_id,
       w.area_code || '/' || w.mode || '_' || coalesce(strftime(timezone(a.time_zone, w.start_ts), '%Y%m%d%H%M'), '')
         || '_to_' || coalesce(strftime(timezone(a.time_zone, w.end_ts), '%Y%m%d%H%M'), '') || '_'
         || CAST(w.window_id AS VARCHAR) || '_output.csv' AS file,
       CAST(s.columns AS INT) AS columns, CAST(3 + s.instants AS INT) AS lines
FROM fetch_windows w JOIN s USING (window_id) LEFT JOIN areas a ON a.area_code = w.area_code
