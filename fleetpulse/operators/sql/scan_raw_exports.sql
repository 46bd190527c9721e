-- One row per raw data line and header position.
WITH l AS (SELECT DISTINCT file, line_no, line FROM export_lines),
f AS (SELECT file, area_code, modified_at FROM export_files WHERE suffix(file, '_output.csv')),
h AS (SELECT l.file, count(*) AS n,
             any_value(string_split(line, ',')) FILTER (WHERE line_no = 1) AS h1,
             any_value(string_split(line, ',')) FILTER (WHERE line_no = 2) AS h2,
             any_value(string_split(line, ',')) FILTER (WHERE line_no = 3) AS h3
      FROM l JOIN f USING (file) GROUP BY l.file HAVING count(*) >= 3),
d AS (SELECT file, line_no, string_split(line, ',') AS fields FROM l WHERE line_no >= 4),
x AS (SELECT d.file, d.line_no, d.fields, h.h1, h.h2, h.h3, unnest(range(2, len(h.h1) + 1)) AS i
      FROM d JOIN h USING (file))
SELECT file, line_no, CAST(i - 1 AS INT) AS pos, h1[i] AS unit, h2[i] AS production_type, h3[i] AS metric,
       fields[1] AS time_raw, nullif(fields[i], '') AS value_raw
FROM x
