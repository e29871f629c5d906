-- with: cells, training_columns
, filled AS (
    SELECT id, j, CASE WHEN variance > 0 THEN coalesce(v, mean) END AS x
    FROM cells JOIN training_columns USING (j) WHERE split = 'train'
)
SELECT a.j AS i, b.j, abs(corr(a.x, b.x)) AS abs_corr
FROM filled a JOIN filled b ON a.id = b.id AND a.j < b.j GROUP BY ALL
