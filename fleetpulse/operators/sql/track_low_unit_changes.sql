-- Units that entered or left each area's low set since its latest save.
WITH m AS (SELECT unit_id, max(ts) AS last_ts FROM production GROUP BY unit_id),
l AS (SELECT p.unit_id, p.value FROM production p JOIN m ON p.unit_id = m.unit_id AND p.ts = m.last_ts),
cur AS (SELECT DISTINCT u.area_code, u.name FROM units u JOIN l USING (unit_id)
        WHERE l.value IS NOT NULL AND u.nominal > 0 AND l.value < 0.2::DOUBLE * u.nominal),
latest AS (SELECT area_code, max(saved_at) AS saved_at FROM low_state GROUP BY area_code),
r AS (SELECT s.area_code, s.names_json FROM low_state s JOIN latest USING (area_code, saved_at)
      WHERE s.names_json IS NOT NULL AND json_valid(s.names_json) AND json_type(s.names_json) = 'ARRAY'),
i AS (SELECT area_code, unnest(json_extract(names_json, '$[*]')) AS item FROM r),
prev AS (SELECT DISTINCT area_code, json_extract_string(item, '$') AS name FROM i WHERE json_type(item) = 'VARCHAR')
SELECT area_code, name, 'entered' AS change FROM (SELECT * FROM cur EXCEPT SELECT * FROM prev)
UNION ALL
SELECT area_code, name, 'left' FROM (SELECT * FROM prev EXCEPT SELECT * FROM cur)
