-- with: cells, training_columns
SELECT j, n, variance, coalesce(variance > 0.01, false) AS kept FROM training_columns
