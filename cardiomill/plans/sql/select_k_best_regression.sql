-- with: cells, labelled_cells
, scores AS (
    SELECT j, CASE WHEN min(v) < max(v) AND min(y) < max(y) AND count(*) >= 3
                   THEN corr(filled, y) ^ 2 / (1 - corr(filled, y) ^ 2) * (count(*) - 2) END AS f_score
    FROM (SELECT *, coalesce(v, avg(v) OVER (PARTITION BY j)) AS filled FROM labelled_cells) GROUP BY j
)
SELECT *, f_score IS NOT NULL AND row_number() OVER (ORDER BY f_score::FLOAT DESC NULLS LAST, j DESC) <= 205 AS selected
FROM scores
