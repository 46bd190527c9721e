-- Maximal runs of consecutive low readings per registered unit.
WITH r AS (SELECT p.unit_id, p.ts, p.value,
                  coalesce(p.value IS NOT NULL AND u.nominal > 0 AND p.value < 0.2::DOUBLE * u.nominal, false) AS low
           FROM production p JOIN units u USING (unit_id)),
s AS (SELECT *, CASE WHEN low AND NOT coalesce(lag(low) OVER (PARTITION BY unit_id ORDER BY ts), false) THEN 1 ELSE 0 END AS st,
             max(ts) OVER (PARTITION BY unit_id) AS unit_last FROM r),
e AS (SELECT *, sum(st) OVER (PARTITION BY unit_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ep FROM s)
SELECT unit_id, min(ts) AS episode_start, max(ts) AS episode_end, count(*) AS readings, min(value) AS min_mw,
       max(ts) = max(unit_last) AS ongoing
FROM e WHERE low GROUP BY unit_id, ep
