-- Per unit and UTC day: counts, range, mean and low readings.
SELECT p.unit_id, CAST(timezone('UTC', p.ts) AS DATE) AS day, count(*) AS readings, count(p.value) AS valued,
       min(p.value) AS min_mw, max(p.value) AS max_mw, avg(p.value) AS mean_mw,
       count(*) FILTER (WHERE p.value IS NOT NULL AND u.nominal > 0 AND p.value < 0.2::DOUBLE * u.nominal) AS low_readings
FROM production p LEFT JOIN units u USING (unit_id)
GROUP BY 1, 2
