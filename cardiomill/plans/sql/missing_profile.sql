-- with: cells
SELECT split, coalesce(j, -1) AS j, count(DISTINCT id) AS n_rows, count(*) AS n_cells,
       count(*) - count(v) AS n_missing, count(DISTINCT id) FILTER (v IS NULL) AS n_rows_missing,
       n_missing / n_cells AS share
FROM cells GROUP BY GROUPING SETS ((split, cells.j), (split))
