-- Units whose newest reading is on a local date before the date of the area's cutoff.
WITH r AS (SELECT p.unit_id, p.ts, u.area_code FROM production p JOIN units u USING (unit_id)),
t AS (SELECT area_code, max(ts) AS t FROM r GROUP BY area_code),
last AS (SELECT unit_id, max(ts) AS last_ts FROM r GROUP BY unit_id)
SELECT u.area_code, u.unit_id, u.name, last.last_ts
FROM units u LEFT JOIN t USING (area_code) LEFT JOIN last USING (unit_id)
LEFT JOIN areas a ON a.area_code = u.area_code
WHERE last.last_ts IS NULL
   OR CAST(timezone(a.time_zone, last.last_ts) AS DATE)
      < CAST(timezone(a.time_zone, t.t - INTERVAL 2 MINUTE) AS DATE)
