-- Registered units whose own newest reading is under 20 % of capacity.
WITH m AS (SELECT unit_id, max(ts) AS last_ts FROM production GROUP BY unit_id),
l AS (SELECT p.unit_id, p.ts AS last_ts, p.value FROM production p
      JOIN m ON p.unit_id = m.unit_id AND p.ts = m.last_ts)
SELECT u.unit_id, u.name, u.area_code, l.last_ts, l.value, u.nominal
FROM units u JOIN l USING (unit_id)
WHERE l.value IS NOT NULL AND u.nominal > 0 AND l.value < 0.2::DOUBLE * u.nominal
