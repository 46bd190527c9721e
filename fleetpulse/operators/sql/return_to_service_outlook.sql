-- Units that are low now, with the share of their area's longer outages that ended within the next 24 hours of lasting.
WITH r AS (SELECT u.area_code, u.unit_id, u.name, p.ts, p.value < 0.2::DOUBLE * u.nominal AS low
           FROM production p JOIN units u USING (unit_id) WHERE p.value IS NOT NULL AND u.nominal > 0),
s AS (SELECT *, sum((NOT low)::INT) OVER (PARTITION BY unit_id ORDER BY ts) AS fine_before FROM r),
o AS (SELECT area_code, unit_id, name, min(ts) FILTER (WHERE low) AS low_since, max(ts) AS last_low, fine_before
      FROM s WHERE low GROUP BY area_code, unit_id, name, fine_before),
e AS (SELECT o.*, (SELECT min(r.ts) FROM r WHERE r.unit_id = o.unit_id AND r.ts > o.last_low) AS back FROM o),
l AS (SELECT area_code, unit_id, name, low_since, back IS NOT NULL AS ended, epoch(coalesce(back, last_low)) - epoch(low_since) AS secs FROM e),
k AS (SELECT area_code, secs, count(*) FILTER (WHERE ended) AS ended,
             (SELECT count(*) FROM l AS x WHERE x.area_code = l.area_code AND x.secs >= l.secs) AS at_risk FROM l GROUP BY area_code, secs)
SELECT area_code, unit_id, name, low_since, secs / 3600 AS hours_low,
       (SELECT count(*) FROM l AS x WHERE x.area_code = l.area_code AND x.secs > l.secs) AS longer_outages,
       CASE WHEN (SELECT count(*) FROM l AS x WHERE x.area_code = l.area_code AND x.secs > l.secs) > 0
            THEN 1 - coalesce((SELECT product(1 - k.ended / k.at_risk) FROM k
                               WHERE k.area_code = l.area_code AND k.secs > l.secs AND k.secs <= l.secs + 86400), 1) END AS return_chance
FROM l WHERE NOT ended
