-- with: cells, training_columns
SELECT id, list((v - mean) / if(variance > 0, sqrt(variance), 1) ORDER BY j) AS features
FROM cells JOIN training_columns USING (j) GROUP BY id
