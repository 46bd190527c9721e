-- Legacy wall-clock text key of each reading and whether it collides within the unit.
WITH w AS (SELECT p.reading_id, p.unit_id, strftime(timezone(a.time_zone, p.ts), '%Y-%m-%dT%H:%M:%S') AS wall_time
           FROM production p JOIN units u USING (unit_id) LEFT JOIN areas a ON a.area_code = u.area_code)
SELECT reading_id, unit_id, wall_time, count(*) OVER (PARTITION BY unit_id, wall_time) > 1 AS collides FROM w
