-- Registry quality issues, one row per unit and issue.
SELECT unit_id, name, 'placeholder' AS issue FROM units
  WHERE location = 'Unknown' AND production_type = 'Unknown' AND installation_date = DATE '2023-01-01'
UNION ALL SELECT unit_id, name, 'no capacity' FROM units WHERE nominal IS NULL
UNION ALL SELECT unit_id, name, 'zero capacity' FROM units WHERE nominal <= 0
UNION ALL SELECT unit_id, name, 'no date' FROM units WHERE installation_date IS NULL
UNION ALL SELECT unit_id, name, 'no location' FROM units WHERE location IS NULL
