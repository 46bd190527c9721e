-- Readings of unit_ids missing from the registry, per unknown id.
SELECT unit_id, count(*) AS readings, min(ts) AS first_ts, max(ts) AS last_ts
FROM production WHERE unit_id NOT IN (SELECT unit_id FROM units WHERE unit_id IS NOT NULL)
GROUP BY unit_id
