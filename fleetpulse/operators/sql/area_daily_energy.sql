-- Daily energy per area from hourly readings, against 24 hours of the area's capacity.
WITH cap AS (SELECT area_code, sum(nominal) AS capacity_mw FROM units GROUP BY area_code),
d AS (SELECT u.area_code, CAST(timezone('UTC', p.ts) AS DATE) AS day, sum(p.value) AS energy_mwh,
             count(DISTINCT p.unit_id) AS units_reporting
      FROM production p JOIN units u USING (unit_id) GROUP BY 1, 2)
SELECT d.area_code, d.day, d.energy_mwh, d.units_reporting, cap.capacity_mw * 24.0 AS capacity_mwh,
       CASE WHEN cap.capacity_mw > 0 THEN 100.0 * d.energy_mwh / (cap.capacity_mw * 24.0) END AS energy_factor_pct
FROM d LEFT JOIN cap USING (area_code)
