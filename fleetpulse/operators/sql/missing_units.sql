-- Units with no reading within 2 minutes of their area's newest time.
WITH r AS (SELECT p.unit_id, p.ts, u.area_code FROM production p JOIN units u USING (unit_id)),
t AS (SELECT area_code, max(ts) AS t FROM r GROUP BY area_code),
last AS (SELECT unit_id, max(ts) AS last_ts FROM r GROUP BY unit_id)
SELECT u.area_code, u.unit_id, u.name, last.last_ts
FROM units u LEFT JOIN t USING (area_code) LEFT JOIN last USING (unit_id)
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.unit_id = u.unit_id AND r.ts >= t.t - INTERVAL 2 MINUTE)
