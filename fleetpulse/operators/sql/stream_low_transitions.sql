-- Low-set transitions per unit in arrival (reading_id) order, ignoring rows not newer than the last accepted one.
WITH r AS (SELECT p.unit_id, p.reading_id, p.ts,
                  coalesce(p.value IS NOT NULL AND u.nominal > 0 AND p.value < 0.2::DOUBLE * u.nominal, false) AS low,
                  max(p.ts) OVER (PARTITION BY p.unit_id ORDER BY p.reading_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_max
           FROM production p LEFT JOIN units u USING (unit_id)),
a AS (SELECT *, lag(low) OVER (PARTITION BY unit_id ORDER BY reading_id) AS before
      FROM r WHERE prev_max IS NULL OR ts > prev_max)
SELECT unit_id, ts, CASE WHEN low THEN 'entered' ELSE 'left' END AS change
FROM a WHERE (before IS NULL AND low) OR (before IS NOT NULL AND low <> before)
