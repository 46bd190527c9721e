-- Header summary of each raw export with three header lines.
WITH l AS (SELECT DISTINCT file, line_no, line FROM export_lines),
f AS (SELECT file FROM export_files WHERE suffix(file, '_output.csv')),
h AS (SELECT l.file, count(*) AS n,
             any_value(string_split(line, ',')) FILTER (WHERE line_no = 1) AS h1,
             any_value(string_split(line, ',')) FILTER (WHERE line_no = 2) AS h2
      FROM l JOIN f USING (file) GROUP BY l.file HAVING count(*) >= 3),
x AS (SELECT file, h1, h2, unnest(range(2, len(h1) + 1)) AS i FROM h),
nk AS (SELECT file, h1[i] AS name FROM x WHERE contains(lower(h2[i]), 'nuclear')),
per AS (SELECT file, name, count(*) AS c FROM nk GROUP BY file, name),
agg AS (SELECT file, sum(c) AS nuclear_columns, count(*) AS units, count(*) FILTER (WHERE c >= 2) AS dual FROM per GROUP BY file)
SELECT h.file, CAST(len(h.h1) - 1 AS INT) AS columns, CAST(coalesce(agg.nuclear_columns, 0) AS INT) AS nuclear_columns,
       CAST(coalesce(agg.units, 0) AS INT) AS units, CAST(coalesce(agg.dual, 0) AS INT) AS dual_channel_units
FROM h LEFT JOIN agg USING (file)
