-- Per-area status report as of 2024-04-02 00:00 UTC.
WITH r AS (SELECT p.unit_id, p.ts, p.value, u.area_code, u.nominal FROM production p JOIN units u USING (unit_id)),
t AS (SELECT area_code, max(ts) AS t FROM r GROUP BY area_code),
m AS (SELECT unit_id, max(ts) AS last_ts FROM r GROUP BY unit_id),
l AS (SELECT r.unit_id, r.value, r.ts FROM r JOIN m ON r.unit_id = m.unit_id AND r.ts = m.last_ts),
snap AS (SELECT r.* FROM r JOIN t ON r.area_code = t.area_code AND r.ts = t.t),
u2 AS (SELECT u.*, coalesce(l.value IS NOT NULL AND u.nominal > 0 AND l.value < 0.2::DOUBLE * u.nominal, false) AS low_latest,
              (epoch(TIMESTAMP '2024-04-02 00:00:00') - epoch(CAST(u.installation_date AS TIMESTAMP))) / 86400.0 / 365.25 AS age,
              l.ts AS last_ts
       FROM units u LEFT JOIN l USING (unit_id)),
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
       (SELECT l.value FROM units fu JOIN l USING (unit_id) WHERE fu.name = a.focus_unit) AS focus_value,
       agg.avg_age_low, coalesce(agg.age_low_count, 0) AS age_low_count,
       agg.avg_age_other, coalesce(agg.other_count, 0) AS other_count
FROM areas a LEFT JOIN t USING (area_code) LEFT JOIN agg USING (area_code)
LEFT JOIN sn USING (area_code) LEFT JOIN mi USING (area_code)
