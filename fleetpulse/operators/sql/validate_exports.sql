-- Per landing-folder file: ok, or the first reason it cannot be cleaned.
WITH l AS (SELECT DISTINCT file, line_no, line FROM export_lines),
s AS (SELECT file, count(*) AS n, any_value(string_split(line, ',')[1]) FILTER (WHERE line_no = 1) AS first_field
      FROM l GROUP BY file),
r AS (SELECT f.file,
             CASE WHEN NOT suffix(f.file, '_output.csv') AND NOT suffix(f.file, '_output_filtered.csv') THEN 'unknown kind'
                  WHEN coalesce(s.n, 0) = 0 THEN 'empty'
                  WHEN suffix(f.file, '_output.csv') AND s.n < 3 THEN 'missing header'
                  WHEN suffix(f.file, '_output_filtered.csv') AND coalesce(s.first_field, '') <> 'TIME' THEN 'missing header'
             END AS reason
      FROM export_files f LEFT JOIN s USING (file))
SELECT file, reason IS NULL AS ok, reason FROM r
