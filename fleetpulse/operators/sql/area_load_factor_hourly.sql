-- Hourly output per area against the capacity of all the area's units.
WITH cap AS (SELECT area_code, sum(nominal) AS capacity_mw FROM units GROUP BY area_code),
h AS (SELECT u.area_code, timezone('UTC', date_trunc('hour', timezone('UTC', p.ts))) AS hour_start,
             sum(p.value) AS total_mw, count(DISTINCT p.unit_id) AS units_reporting
      FROM production p JOIN units u USING (unit_id) GROUP BY 1, 2)
SELECT h.area_code, h.hour_start, h.total_mw, cap.capacity_mw,
       coalesce(CASE WHEN cap.capacity_mw > 0 THEN 100.0 * h.total_mw / cap.capacity_mw END, 0.0) AS load_factor_pct,
       h.units_reporting
FROM h LEFT JOIN cap USING (area_code)
