-- Every UTC hour between a unit's first and last reading, with the mean of its values, a straight line over short holes, or null.
WITH h AS (SELECT unit_id, time_bucket(INTERVAL 1 HOUR, ts) AS hour_start, avg(value) FILTER (WHERE isfinite(value)) AS value
           FROM production GROUP BY ALL),
g AS (SELECT unit_id, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start FROM h GROUP BY unit_id),
m AS (SELECT * FROM h WHERE value IS NOT NULL),
b AS (SELECT g.unit_id, g.hour_start, p.hour_start AS h0, p.value AS v0 FROM g ASOF LEFT JOIN m p
      ON p.unit_id = g.unit_id AND p.hour_start <= g.hour_start),
n AS (SELECT b.*, q.hour_start AS h1, q.value AS v1 FROM b ASOF LEFT JOIN m q ON q.unit_id = b.unit_id AND q.hour_start >= b.hour_start)
SELECT unit_id, hour_start,
       CASE WHEN h0 = hour_start THEN v0
            WHEN h1 - h0 <= INTERVAL 3 HOUR THEN v0 + (v1 - v0) * (epoch(hour_start) - epoch(h0)) / (epoch(h1) - epoch(h0)) END AS value,
       CASE WHEN h0 = hour_start THEN 'measured' WHEN h1 - h0 <= INTERVAL 3 HOUR THEN 'filled' ELSE 'missing' END AS status
FROM n
