-- The ten unit texts with the most provider cells, and their share of all cells.
WITH c AS (SELECT unit, count(*) AS cells FROM fetched_cells GROUP BY unit)
SELECT CAST(row_number() OVER (ORDER BY cells DESC, unit) AS INT) AS rank, unit, cells,
       cells / (SELECT count(*) FROM fetched_cells)::DOUBLE AS share
FROM c ORDER BY cells DESC, unit LIMIT 10
