-- Provider names equal to a registered name up to case and outer spaces.
WITH cand AS (SELECT DISTINCT unit FROM fetched_cells WHERE contains(lower(production_type), 'nuclear')
              AND unit NOT IN (SELECT name FROM units WHERE name IS NOT NULL))
SELECT cand.unit, u.unit_id, u.name FROM cand JOIN units u ON upper(trim(cand.unit)) = upper(trim(u.name))
