-- Names of each area's latest saved low set; non-string items and broken JSON add nothing.
WITH latest AS (SELECT area_code, max(saved_at) AS saved_at FROM low_state GROUP BY area_code),
r AS (SELECT s.area_code, s.names_json FROM low_state s JOIN latest USING (area_code, saved_at)
      WHERE s.names_json IS NOT NULL AND json_valid(s.names_json) AND json_type(s.names_json) = 'ARRAY'),
i AS (SELECT area_code, unnest(json_extract(names_json, '$[*]')) AS item FROM r)
SELECT DISTINCT area_code, json_extract_string(item, '$') AS name FROM i WHERE json_type(item) = 'VARCHAR'
