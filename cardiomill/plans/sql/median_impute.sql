-- with: cells, training_columns
SELECT id, list(coalesce(v, median) ORDER BY j) AS features, (count(*) - count(v))::INT AS n_filled
FROM cells JOIN training_columns USING (j) GROUP BY id
