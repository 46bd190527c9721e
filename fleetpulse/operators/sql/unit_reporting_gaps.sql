-- Consecutive instants of one unit's series more than 3 hours apart.
WITH o AS (SELECT unit_id, lag(ts) OVER (PARTITION BY unit_id ORDER BY ts) AS gap_start, ts AS gap_end FROM production)
SELECT unit_id, gap_start, gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 3600000000.0 AS gap_hours
FROM o WHERE gap_start IS NOT NULL AND gap_end - gap_start > INTERVAL 3 HOUR
