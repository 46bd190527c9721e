-- Registry rows for nuclear provider names the registry lacks, with fresh ids and placeholders.
WITH names AS (SELECT unit AS name, min(area_code) AS area_code FROM fetched_cells
               WHERE contains(lower(production_type), 'nuclear') GROUP BY unit),
fresh AS (SELECT * FROM names WHERE name NOT IN (SELECT name FROM units WHERE name IS NOT NULL))
SELECT (SELECT coalesce(max(unit_id), 0) FROM units) + row_number() OVER (ORDER BY name) AS unit_id, name,
       'Unknown' AS location, 'Unknown' AS production_type, DATE '2023-01-01' AS installation_date,
       MAP {}::MAP(VARCHAR, VARCHAR) AS characteristics, NULL::DOUBLE AS nominal, area_code
FROM fresh
