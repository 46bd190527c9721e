-- Mean whole-day age of dated units low by their own newest reading, per area.
WITH m AS (SELECT unit_id, max(ts) AS last_ts FROM production GROUP BY unit_id),
l AS (SELECT p.unit_id, p.value FROM production p JOIN m ON p.unit_id = m.unit_id AND p.ts = m.last_ts)
SELECT u.area_code, avg(date_diff('day', u.installation_date, DATE '2024-04-02') / 365.25) AS avg_age_years,
       count(*) AS units
FROM units u JOIN l USING (unit_id)
WHERE l.value IS NOT NULL AND u.nominal > 0 AND l.value < 0.2::DOUBLE * u.nominal
  AND u.installation_date IS NOT NULL
GROUP BY u.area_code
