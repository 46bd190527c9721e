-- Units low in their area's snapshot and the days since they were last at or above 20 %.
WITH r AS (SELECT p.unit_id, p.ts, p.value, u.area_code, u.name, u.nominal
           FROM production p JOIN units u USING (unit_id)),
t AS (SELECT area_code, max(ts) AS t FROM r GROUP BY area_code),
b AS (SELECT unit_id, min(ts) AS first_ts,
             max(ts) FILTER (WHERE value IS NOT NULL AND value >= 0.2::DOUBLE * nominal) AS ok_ts
      FROM r GROUP BY unit_id)
SELECT r.area_code, r.unit_id, r.name, r.value, r.nominal,
       (epoch_us(t.t) - epoch_us(coalesce(b.ok_ts, b.first_ts))) / 86400000000.0 AS days_low
FROM r JOIN t ON r.area_code = t.area_code AND r.ts = t.t JOIN b USING (unit_id)
WHERE r.value IS NOT NULL AND r.nominal > 0 AND r.value < 0.2::DOUBLE * r.nominal
