-- Per export file, how its own readings compare with the stored ones.
WITH l AS (SELECT DISTINCT file, line_no, line FROM export_lines),
f AS (SELECT file, area_code, modified_at,
             CASE WHEN suffix(file, '_output_filtered.csv') THEN 'cleaned' WHEN suffix(file, '_output.csv') THEN 'raw' END AS kind
      FROM export_files),
h AS (SELECT file, count(*) AS n,
             any_value(string_split(line, ',')) FILTER (WHERE line_no = 1) AS h1,
             any_value(string_split(line, ',')) FILTER (WHERE line_no = 2) AS h2,
             any_value(string_split(line, ',')) FILTER (WHERE line_no = 3) AS h3
      FROM l GROUP BY file),
g AS (SELECT f.*, h.h1, h.h2, h.h3 FROM f JOIN h USING (file)
      WHERE (f.kind = 'raw' AND h.n >= 3 AND trim(h.h1[1]) = '') OR (f.kind = 'cleaned' AND h.h1[1] = 'TIME')),
rd AS (SELECT file, line_no, string_split(line, ',') AS fields FROM l WHERE line_no >= 4),
rx AS (SELECT g.file, g.area_code, g.modified_at, rd.line_no, rd.fields, g.h1, g.h2, g.h3,
              unnest(range(2, len(g.h1) + 1)) AS i
       FROM rd JOIN g USING (file) WHERE g.kind = 'raw' AND true),
rk AS (SELECT *, row_number() OVER (PARTITION BY file, line_no, h1[i] ORDER BY i) AS rn FROM rx
       WHERE contains(lower(h2[i]), 'nuclear') AND NOT (fields[i] IS NULL OR lower(trim(fields[i])) IN ('', 'nan', '-nan'))),
rc AS (SELECT file, area_code, modified_at, line_no, i AS pos, h1[i] AS unit, fields[1] AS time_raw, trim(fields[i]) AS t,
              lower(trim(h3[i])) = 'actual consumption' AS neg FROM rk WHERE rn = 1),
cd AS (SELECT file, line_no, string_split(line, ',') AS fields FROM l WHERE line_no >= 2),
cx AS (SELECT g.file, g.area_code, g.modified_at, cd.line_no, cd.fields, g.h1, unnest(range(2, len(g.h1) + 1)) AS i
       FROM cd JOIN g USING (file) WHERE g.kind = 'cleaned'),
cc AS (SELECT file, area_code, modified_at, line_no, i AS pos, h1[i] AS unit, fields[1] AS time_raw, trim(fields[i]) AS t,
              false AS neg FROM cx WHERE NOT (fields[i] IS NULL OR lower(trim(fields[i])) IN ('', 'nan', '-nan'))),
c AS (SELECT * FROM rc UNION ALL SELECT * FROM cc),
d0 AS (SELECT c.*, a.time_zone, trim(c.time_raw) AS tt FROM c LEFT JOIN areas a USING (area_code)),
m0 AS (SELECT *, regexp_extract(tt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?$',
                                ['d', 'hm', 's', 'o']) AS x FROM d0),
n0 AS (SELECT *, CASE WHEN x.d <> '' THEN try_strptime(x.d || ' ' || x.hm || coalesce(nullif(x.s, ''), ':00'),
                                                       '%Y-%m-%d %H:%M:%S') END AS naive FROM m0),
p0 AS (SELECT * EXCLUDE (x, naive, tt),
       CASE WHEN naive IS NULL THEN NULL
            WHEN x.o = 'Z' THEN timezone('UTC', naive)
            WHEN x.o <> '' THEN timezone('UTC', naive - (CASE WHEN x.o[1] = '-' THEN -1 ELSE 1 END)
                                 * (CAST(x.o[2:3] AS INT) * INTERVAL 1 HOUR + CAST(x.o[5:6] AS INT) * INTERVAL 1 MINUTE))
            ELSE timezone(time_zone, naive) END AS ts,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
            THEN TRY_CAST(t AS DOUBLE) END AS num
       FROM n0),
ok AS (SELECT *, (CASE WHEN neg THEN -num ELSE num END) + 0.0 AS value FROM p0 WHERE ts IS NOT NULL AND num IS NOT NULL),
r AS (SELECT file, unit, ts, arg_min(value, (line_no, pos)) AS value FROM ok GROUP BY file, unit, ts),
s AS (SELECT u.name, p.ts, p.value FROM production p JOIN units u ON u.unit_id = p.unit_id),
x AS (SELECT r.file, r.unit, r.ts, bool_or(s.name IS NOT NULL) AS found, bool_or(coalesce(s.value = r.value, false)) AS equal
      FROM r LEFT JOIN s ON s.name = r.unit AND s.ts = r.ts GROUP BY r.file, r.unit, r.ts)
SELECT e.file, min(e.area_code) AS area_code, coalesce(any_value(n.readings), 0) AS readings, coalesce(any_value(n.same), 0) AS same,
       coalesce(any_value(n.different), 0) AS different, coalesce(any_value(n.absent), 0) AS absent
FROM export_files e LEFT JOIN (
    SELECT file, count(*) AS readings, count(*) FILTER (WHERE equal) AS same,
           count(*) FILTER (WHERE found AND NOT equal) AS different, count(*) FILTER (WHERE NOT found) AS absent
    FROM x GROUP BY file) n ON n.file = e.file
GROUP BY e.file
