training_columns AS (
    SELECT j, count(v) AS n, coalesce(avg(v), 0) AS mean,
           CASE WHEN min(v) = max(v) THEN 0 ELSE var_pop(v) END AS variance,
           coalesce(median(v), 0) AS median, quantile_cont(v, 0.75) - quantile_cont(v, 0.25) AS iqr
    FROM cells WHERE split = 'train' GROUP BY j
)
