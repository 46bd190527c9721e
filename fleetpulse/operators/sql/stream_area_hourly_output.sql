-- Hourly output per area over all stored readings of registered units.
SELECT u.area_code, timezone('UTC', date_trunc('hour', timezone('UTC', p.ts))) AS hour_start,
       sum(p.value) AS total_mw, count(*) AS readings, count(DISTINCT p.unit_id) AS units_reporting
FROM production p JOIN units u USING (unit_id) GROUP BY 1, 2
