-- Fleet report as of 2024-04-02 00:00 UTC on the store after ingesting all provider cells.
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
added AS (SELECT * FROM f WHERE NOT EXISTS (SELECT 1 FROM production p WHERE p.unit_id = f.unit_id AND p.ts = f.ts)),
units2 AS (SELECT unit_id, name, location, production_type, installation_date, characteristics, nominal, area_code
           FROM units
           UNION ALL SELECT unit_id, name, 'Unknown', 'Unknown', DATE '2023-01-01', MAP {}::MAP(VARCHAR, VARCHAR),
                            NULL::DOUBLE, area_code FROM newu),
production2 AS (SELECT unit_id, ts, value FROM production UNION ALL SELECT unit_id, ts, value FROM added),
r AS (SELECT p.unit_id, p.ts, p.value, u.area_code, u.nominal FROM production2 p JOIN units2 u USING (unit_id)),
t AS (SELECT area_code, max(ts) AS t FROM r GROUP BY area_code),
mx AS (SELECT unit_id, max(ts) AS last_ts FROM r GROUP BY unit_id),
l AS (SELECT r.unit_id, r.value, r.ts FROM r JOIN mx ON r.unit_id = mx.unit_id AND r.ts = mx.last_ts),
snap AS (SELECT r.* FROM r JOIN t ON r.area_code = t.area_code AND r.ts = t.t),
u2 AS (SELECT u.*, coalesce(l.value IS NOT NULL AND u.nominal > 0 AND l.value < 0.2::DOUBLE * u.nominal, false) AS low_latest,
              (epoch(TIMESTAMP '2024-04-02 00:00:00') - epoch(CAST(u.installation_date AS TIMESTAMP))) / 86400.0 / 365.25 AS age,
              l.ts AS last_ts
       FROM units2 u LEFT JOIN l USING (unit_id)),
agg AS (SELECT area_code, sum(nominal) AS total_nominal,
               avg(age) FILTER (WHERE installation_date IS NOT NULL AND low_latest) AS avg_age_low,
               count(*) FILTER (WHERE installation_date IS NOT NULL AND low_latest) AS age_low_count,
               avg(age) FILTER (WHERE installation_date IS NOT NULL AND NOT low_latest) AS avg_age_other,
               count(*) FILTER (WHERE installation_date IS NOT NULL AND NOT low_latest) AS other_count
        FROM u2 GROUP BY area_code),
sn AS (SELECT area_code, sum(value) AS total_production,
              count(*) FILTER (WHERE value IS NOT NULL AND nominal > 0 AND value < 0.2::DOUBLE * nominal) AS low_count
       FROM snap GROUP BY area_code),
mi AS (SELECT u2.area_code, count(*) AS missing_count FROM u2 LEFT JOIN t USING (area_code)
       WHERE u2.last_ts IS NULL OR t.t IS NULL OR u2.last_ts < t.t - INTERVAL 2 MINUTE GROUP BY u2.area_code)
SELECT a.area_code, t.t AS latest_ts, sn.total_production, agg.total_nominal,
       coalesce(CASE WHEN agg.total_nominal > 0 THEN 100.0 * sn.total_production / agg.total_nominal END, 0.0) AS load_factor_pct,
       coalesce(sn.low_count, 0) AS low_count, coalesce(mi.missing_count, 0) AS missing_count,
       (SELECT l.value FROM units2 fu JOIN l USING (unit_id) WHERE fu.name = a.focus_unit) AS focus_value,
       agg.avg_age_low, coalesce(agg.age_low_count, 0) AS age_low_count,
       agg.avg_age_other, coalesce(agg.other_count, 0) AS other_count
FROM areas a LEFT JOIN t USING (area_code) LEFT JOIN agg USING (area_code)
LEFT JOIN sn USING (area_code) LEFT JOIN mi USING (area_code)
