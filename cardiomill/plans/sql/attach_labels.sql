-- with: cells, labelled_cells
SELECT id, y, list(v ORDER BY j) AS features FROM labelled_cells GROUP BY ALL
