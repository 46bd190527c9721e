-- Every delivery that changes a reading's value, when each takes effect in order of delivery.
WITH d AS (SELECT c.*, a.time_zone, trim(c.time_raw) AS tt FROM fetched_cells c LEFT JOIN areas a USING (area_code)),
m AS (SELECT *, regexp_extract(tt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?$',
                               ['d', 'hm', 's', 'o']) AS x FROM d),
n AS (SELECT *, CASE WHEN x.d <> '' THEN try_strptime(x.d || ' ' || x.hm || coalesce(nullif(x.s, ''), ':00'),
                                                      '%Y-%m-%d %H:%M:%S') END AS naive FROM m),
pc AS (SELECT * EXCLUDE (x, naive, tt),
       CASE WHEN naive IS NULL THEN NULL
            WHEN x.o = 'Z' THEN timezone('UTC', naive)
            WHEN x.o <> '' THEN timezone('UTC', naive - (CASE WHEN x.o[1] = '-' THEN -1 ELSE 1 END)
                                 * (CAST(x.o[2:3] AS INT) * INTERVAL 1 HOUR + CAST(x.o[5:6] AS INT) * INTERVAL 1 MINUTE))
            ELSE timezone(time_zone, naive) END AS ts,
       value_raw IS NULL OR lower(trim(value_raw)) IN ('', 'nan', '-nan') AS blank,
       CASE WHEN regexp_full_match(trim(value_raw), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                 AND isfinite(TRY_CAST(trim(value_raw) AS DOUBLE))
            THEN TRY_CAST(trim(value_raw) AS DOUBLE) END AS num,
       contains(lower(production_type), 'nuclear') AS nuclear
       FROM n),
ch AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY window_id, unit, ts ORDER BY pos, cell_id) AS rn
                      FROM pc WHERE nuclear AND ts IS NOT NULL AND NOT blank) WHERE rn = 1),
mv AS (SELECT *, CASE WHEN lower(trim(metric)) = 'actual consumption' THEN -num ELSE num END + 0.0 AS value FROM ch),
v AS (SELECT unit AS name, ts, window_id, fetched_at, value FROM mv WHERE value IS NOT NULL
      UNION ALL
      SELECT u.name, p.ts, NULL, NULL, p.value FROM production p JOIN units u USING (unit_id)),
l AS (SELECT *, lag(value) OVER w AS old_value, row_number() OVER w AS place FROM v
      WINDOW w AS (PARTITION BY name, ts ORDER BY fetched_at NULLS FIRST, window_id NULLS FIRST))
SELECT name, ts, window_id, fetched_at AS revised_at, old_value, value AS new_value
FROM l WHERE place > 1 AND value IS DISTINCT FROM old_value
