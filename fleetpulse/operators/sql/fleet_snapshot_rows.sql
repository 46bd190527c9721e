-- Rows of each area's units at exactly the area's newest time.
WITH r AS (SELECT p.unit_id, p.ts, p.value, u.area_code FROM production p JOIN units u USING (unit_id)),
t AS (SELECT area_code, max(ts) AS t FROM r GROUP BY area_code)
SELECT r.area_code, r.unit_id, r.ts, r.value
FROM r JOIN t ON r.area_code = t.area_code AND r.ts = t.t
