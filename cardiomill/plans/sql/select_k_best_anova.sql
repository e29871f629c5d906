-- with: ecg_cells
, filled AS (
    SELECT *, avg(v) OVER (PARTITION BY j) AS mean, coalesce(v, mean) AS x FROM ecg_cells WHERE y IS NOT NULL
), scores AS (
    SELECT j, CASE WHEN min(v) < max(v) AND count(DISTINCT y) BETWEEN 2 AND count(*) - 1
                   THEN sum((class_mean - mean) ^ 2) / (count(DISTINCT y) - 1)
                        / (sum((x - class_mean) ^ 2) / (count(*) - count(DISTINCT y))) END AS f_score
    FROM (SELECT *, avg(x) OVER (PARTITION BY j, y) AS class_mean FROM filled) GROUP BY j
)
SELECT *, f_score IS NOT NULL AND row_number() OVER (ORDER BY f_score::FLOAT DESC NULLS LAST, j DESC) <= 633 AS selected
FROM scores
