-- One dashboard row per area, as of 2024-04-02 00:00 UTC.
WITH r AS (SELECT p.unit_id, p.ts, p.value, u.area_code, u.nominal FROM production p JOIN units u USING (unit_id)),
t AS (SELECT area_code, max(ts) AS t FROM r GROUP BY area_code),
last AS (SELECT unit_id, max(ts) AS last_ts FROM r GROUP BY unit_id),
snap AS (SELECT r.* FROM r JOIN t ON r.area_code = t.area_code AND r.ts = t.t)
SELECT a.area_code,
       (SELECT count(*) FROM units u WHERE u.area_code = a.area_code) AS units,
       (SELECT count(*) FROM snap s WHERE s.area_code = a.area_code) AS reporting,
       (SELECT count(*) FROM snap s WHERE s.area_code = a.area_code
          AND s.value IS NOT NULL AND s.nominal > 0 AND s.value < 0.2::DOUBLE * s.nominal) AS low,
       (SELECT count(*) FROM units u LEFT JOIN last USING (unit_id)
          WHERE u.area_code = a.area_code AND (last.last_ts IS NULL OR t.t IS NULL
                OR last.last_ts < t.t - INTERVAL 2 MINUTE)) AS missing,
       (SELECT count(*) FROM units u LEFT JOIN last USING (unit_id)
          WHERE u.area_code = a.area_code AND last.last_ts IS NULL) AS never_reported,
       (epoch_us(TIMESTAMPTZ '2024-04-02 00:00:00+00') - epoch_us(t.t)) / 3600000000.0 AS behind_hours
FROM areas a LEFT JOIN t USING (area_code)
