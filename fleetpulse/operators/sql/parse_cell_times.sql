-- Instant of every distinct (area, provider time text); wall times use the area's zone.
WITH d AS (SELECT DISTINCT c.area_code, c.time_raw, a.time_zone, trim(c.time_raw) AS tt
           FROM fetched_cells c LEFT JOIN areas a USING (area_code)),
m AS (SELECT *, regexp_extract(tt, '^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2})(:[0-9]{2})?(Z|[+-][0-9]{2}:[0-9]{2})?$',
                               ['d', 'hm', 's', 'o']) AS x
      FROM d),
n AS (SELECT *, CASE WHEN x.d <> '' THEN try_strptime(x.d || ' ' || x.hm || coalesce(nullif(x.s, ''), ':00'),
                                                      '%Y-%m-%d %H:%M:%S') END AS naive FROM m)
SELECT area_code, time_raw,
       CASE WHEN naive IS NULL THEN NULL
            WHEN x.o = 'Z' THEN timezone('UTC', naive)
            WHEN x.o <> '' THEN timezone('UTC', naive - (CASE WHEN x.o[1] = '-' THEN -1 ELSE 1 END)
                                 * (CAST(x.o[2:3] AS INT) * INTERVAL 1 HOUR + CAST(x.o[5:6] AS INT) * INTERVAL 1 MINUTE))
            ELSE timezone(time_zone, naive) END AS ts
FROM n
