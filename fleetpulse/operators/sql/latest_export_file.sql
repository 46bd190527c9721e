-- Newest raw and cleaned export per area (greatest modified_at, then greatest name).
WITH k AS (SELECT *, CASE WHEN suffix(file, '_output_filtered.csv') THEN 'cleaned'
                          WHEN suffix(file, '_output.csv') THEN 'raw' END AS kind FROM export_files)
SELECT area_code, kind, arg_max(file, (modified_at, file)) AS file, max(modified_at) AS modified_at
FROM k WHERE kind IS NOT NULL GROUP BY area_code, kind
