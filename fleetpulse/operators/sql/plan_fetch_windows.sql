-- Next HIST and NORM requests per area as of 2024-04-02 00:00 UTC.
WITH c AS (SELECT DISTINCT u.area_code, p.ts FROM production p JOIN units u USING (unit_id)),
o AS (SELECT area_code, lag(ts) OVER (PARTITION BY area_code ORDER BY ts) AS g0, ts AS g1 FROM c),
fg AS (SELECT area_code, arg_min(g0, g0) AS g0, arg_min(g1, g0) AS g1 FROM o
       WHERE g0 IS NOT NULL AND g1 - g0 > INTERVAL 3 HOUR GROUP BY area_code),
mx AS (SELECT area_code, max(ts) AS max_ts FROM c GROUP BY area_code),
b AS (SELECT a.area_code, mx.max_ts, fg.g0, fg.g1 FROM areas a LEFT JOIN mx USING (area_code) LEFT JOIN fg USING (area_code)),
w AS (SELECT area_code, 'HIST' AS mode,
             CASE WHEN max_ts IS NULL THEN TIMESTAMPTZ '2024-04-02 00:00:00+00' - INTERVAL 240 HOUR ELSE g0 + INTERVAL 1 SECOND END AS start_ts,
             CASE WHEN max_ts IS NULL THEN TIMESTAMPTZ '2024-04-02 00:00:00+00'
                  ELSE least(g1 - INTERVAL 1 SECOND, g0 + INTERVAL 1 SECOND + INTERVAL 240 HOUR) END AS end_ts
      FROM b
      UNION ALL
      SELECT area_code, 'NORM', coalesce(max_ts + INTERVAL 1 MINUTE, TIMESTAMPTZ '2024-04-02 00:00:00+00' - INTERVAL 2 HOUR),
             TIMESTAMPTZ '2024-04-02 00:00:00+00' FROM b)
SELECT * FROM w WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND start_ts < end_ts
