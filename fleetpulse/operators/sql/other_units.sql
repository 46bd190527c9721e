-- Dated units that are not low by their own newest reading.
WITH m AS (SELECT unit_id, max(ts) AS last_ts FROM production GROUP BY unit_id),
l AS (SELECT p.unit_id, p.value FROM production p JOIN m ON p.unit_id = m.unit_id AND p.ts = m.last_ts),
low AS (SELECT u.unit_id FROM units u JOIN l USING (unit_id)
        WHERE l.value IS NOT NULL AND u.nominal > 0 AND l.value < 0.2::DOUBLE * u.nominal)
SELECT unit_id, name, area_code, installation_date FROM units
WHERE installation_date IS NOT NULL AND unit_id NOT IN (SELECT unit_id FROM low)
