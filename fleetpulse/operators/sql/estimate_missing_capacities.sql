WITH seen AS (
    SELECT u.unit_id, u.name, u.area_code, max(p.value) FILTER (isfinite(p.value)) AS top,
           max(p.ts) AS last_ts, arg_max_null(p.value, p.ts) AS last_value
    FROM units u LEFT JOIN production p ON p.unit_id = u.unit_id
    WHERE u.nominal IS NULL OR NOT u.nominal > 0
    GROUP BY u.unit_id, u.name, u.area_code)
SELECT unit_id, name, area_code, CASE WHEN top > 0 THEN top END AS estimated_nominal, last_ts, last_value,
       coalesce(last_value < 0.2 * CASE WHEN top > 0 THEN top END, false) AS is_low
FROM seen
