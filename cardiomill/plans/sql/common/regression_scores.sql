regression_scores AS (
    SELECT search_id, candidate, fold, count(*) AS n,
           CASE WHEN min(y) < max(y) THEN 1 - avg((y - prediction) ^ 2) / var_pop(y) END AS r2,
           avg(abs(y - prediction)) AS mae,
           sqrt(avg((y - prediction) ^ 2)) AS rmse
    FROM predictions WHERE task = 'regression' GROUP BY ALL
)
