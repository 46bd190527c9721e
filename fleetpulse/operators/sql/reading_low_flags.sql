-- Low flag and percentage of capacity of every reading.
SELECT p.reading_id, p.unit_id, p.ts,
       coalesce(p.value IS NOT NULL AND u.nominal > 0 AND p.value < 0.2::DOUBLE * u.nominal, false) AS is_low,
       CASE WHEN u.nominal <> 0 THEN 100.0 * p.value / u.nominal END AS pct_nominal
FROM production p LEFT JOIN units u USING (unit_id)
