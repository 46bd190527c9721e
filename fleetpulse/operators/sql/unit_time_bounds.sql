-- First and last time, rows and valued rows per unit_id.
SELECT unit_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS readings, count(value) AS valued
FROM production GROUP BY unit_id
