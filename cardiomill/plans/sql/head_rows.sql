-- with: cells, labelled_cells
SELECT id, y, list(cells.v ORDER BY j) AS features
FROM cells LEFT JOIN labelled_cells USING (id, j) WHERE split = 'train' GROUP BY ALL ORDER BY id LIMIT 5
