-- One bounded HIST request per coverage gap (one second inside each end, at most 240 hours).
WITH c AS (SELECT DISTINCT u.area_code, p.ts FROM production p JOIN units u USING (unit_id)),
o AS (SELECT area_code, lag(ts) OVER (PARTITION BY area_code ORDER BY ts) AS g0, ts AS g1 FROM c),
g AS (SELECT area_code, g0, g1 FROM o WHERE g0 IS NOT NULL AND g1 - g0 > INTERVAL 3 HOUR)
SELECT area_code, 'HIST' AS mode, g0 + INTERVAL 1 SECOND AS start_ts,
       least(g1 - INTERVAL 1 SECOND, g0 + INTERVAL 1 SECOND + INTERVAL 240 HOUR) AS end_ts
FROM g
