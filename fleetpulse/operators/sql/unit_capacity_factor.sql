-- Capacity factor and low share per unit with capacity over its whole history.
SELECT p.unit_id, count(*) AS readings,
       count(*) FILTER (WHERE isfinite(p.value)) AS valued,
       avg(p.value / u.nominal) FILTER (WHERE isfinite(p.value)) AS capacity_factor,
       CAST(count(*) FILTER (WHERE isfinite(p.value) AND p.value < 0.2::DOUBLE * u.nominal) AS DOUBLE)
         / nullif(count(*) FILTER (WHERE isfinite(p.value)), 0) AS low_share
FROM production p JOIN units u USING (unit_id)
WHERE u.nominal > 0
GROUP BY p.unit_id
