-- Readings the store lacks after cleaning provider cells; the first delivery wins.
WITH d AS (SELECT c.*, a.time_zone, trim(c.time_raw) AS tt FROM fetched_cells c LEFT JOIN areas a USING (area_code)),
m AS (SELECT *, regexp_extract(tt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?$',
                               ['d', 'hm', 's', 'o']) AS x FROM d),
n AS (SELECT *, CASE WHEN x.d <> '' THEN try_strptime(x.d || ' ' || x.hm || coalesce(nullif(x.s, ''), ':00'),
                                                      '%Y-%m-%d %H:%M:%S') END AS naive FROM m),
pc AS (SELECT * EXCLUDE (x, naive, tt),
       CASE WHEN naive IS NULL THEN NULL
            WHEN x.o = 'Z' THEN timezone('UTC', naive)
            WHEN x.o <> '' THEN timezone('UTC', naive - (CASE WHEN x.o[1] = '-' THEN -1 ELSE 1 END)
                                 * (CAST(x.o[2:3] AS INT) * INTERVAL 1 HOUR + CAST(x.o[5:6] AS INT) * INTERVAL 1 MINUTE))
            ELSE timezone(time_zone, naive) END AS ts,
       value_raw IS NULL OR lower(trim(value_raw)) IN ('', 'nan', '-nan') AS blank,
       CASE WHEN regexp_full_match(trim(value_raw), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(value_raw) AS DOUBLE))
            THEN TRY_CAST(trim(value_raw) AS DOUBLE) END AS num,
       contains(lower(production_type), 'nuclear') AS nuclear
       FROM n),
ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY window_id, unit, ts ORDER BY pos, cell_id) AS rn
                      FROM pc WHERE nuclear AND ts IS NOT NULL AND NOT blank) WHERE rn = 1),
mv AS (SELECT *, CASE WHEN lower(trim(metric)) = 'actual consumption' THEN -num ELSE num END + 0.0 AS value FROM ch),
names AS (SELECT unit AS name, min(area_code) AS area_code FROM fetched_cells
          WHERE contains(lower(production_type), 'nuclear') GROUP BY unit),
fresh AS (SELECT * FROM names WHERE name NOT IN (SELECT name FROM units WHERE name IS NOT NULL)),
newu AS (SELECT (SELECT coalesce(max(unit_id), 0) FROM units) + row_number() OVER (ORDER BY name) AS unit_id,
                name, area_code FROM fresh),
reg AS (SELECT unit_id, name, area_code FROM units UNION ALL SELECT unit_id, name, area_code FROM newu),
k AS (SELECT r.unit_id, mv.ts, mv.value, mv.fetched_at, mv.window_id FROM mv JOIN reg r ON r.name = mv.unit
      WHERE mv.value IS NOT NULL),
f AS (SELECT unit_id, ts, arg_min(value, (fetched_at, window_id)) AS value FROM k GROUP BY unit_id, ts),
added AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM production p WHERE p.unit_id = f.unit_id AND p.ts = f.ts))
SELECT unit_id, ts, value FROM added
