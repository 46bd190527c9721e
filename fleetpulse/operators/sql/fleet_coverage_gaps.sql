-- Consecutive distinct instants of an area's stored readings more than 3 hours apart.
WITH c AS (SELECT DISTINCT u.area_code, p.ts FROM production p JOIN units u USING (unit_id)),
o AS (SELECT area_code, lag(ts) OVER (PARTITION BY area_code ORDER BY ts) AS gap_start, ts AS gap_end FROM c)
SELECT area_code, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM o WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 3 HOUR
