-- Per raw file, data line and nuclear unit: the leftmost non-blank field, signed.
WITH l AS (SELECT DISTINCT file, line_no, line FROM export_lines),
f AS (SELECT file, area_code, modified_at FROM export_files WHERE suffix(file, '_output.csv')),
h AS (SELECT l.file, count(*) AS n,
             any_value(string_split(line, ',')) FILTER (WHERE line_no = 1) AS h1,
             any_value(string_split(line, ',')) FILTER (WHERE line_no = 2) AS h2,
             any_value(string_split(line, ',')) FILTER (WHERE line_no = 3) AS h3
      FROM l JOIN f USING (file) GROUP BY l.file HAVING count(*) >= 3),
d AS (SELECT file, line_no, string_split(line, ',') AS fields FROM l WHERE line_no >= 4),
x AS (SELECT d.file, d.line_no, d.fields, h.h1, h.h2, h.h3, unnest(range(2, len(h.h1) + 1)) AS i
      FROM d JOIN h USING (file)),
k AS (SELECT *, h1[i] AS unit, trim(fields[i]) AS t,
             row_number() OVER (PARTITION BY file, line_no, h1[i] ORDER BY i) AS rn
      FROM x WHERE contains(lower(h2[i]), 'nuclear')
        AND NOT (fields[i] IS NULL OR lower(trim(fields[i])) IN ('', 'nan', '-nan')))
SELECT file, line_no, unit, replace(fields[1], ' ', 'T') AS time_iso, t AS value_text,
       CASE WHEN regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(TRY_CAST(t AS DOUBLE))
            THEN (CASE WHEN lower(trim(h3[i])) = 'actual consumption' THEN -TRY_CAST(t AS DOUBLE)
                       ELSE TRY_CAST(t AS DOUBLE) END) + 0.0 END AS value
FROM k WHERE rn = 1
