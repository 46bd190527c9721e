-- Each unit_id's newest reading.
WITH m AS (SELECT unit_id, max(ts) AS last_ts FROM production GROUP BY unit_id)
SELECT p.unit_id, p.ts AS last_ts, p.value FROM production p JOIN m ON p.unit_id = m.unit_id AND p.ts = m.last_ts
