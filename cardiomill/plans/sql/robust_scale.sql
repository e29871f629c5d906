-- with: cells, training_columns
SELECT id, list((v - median) / if(iqr > 0, iqr, 1) ORDER BY j) AS features
FROM cells JOIN training_columns USING (j) GROUP BY id
