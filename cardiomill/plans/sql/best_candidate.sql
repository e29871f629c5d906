-- with: predictions, regression_scores, classification_scores
, scores AS (
    SELECT search_id, 'regression' AS task, candidate, fold, r2 AS score FROM regression_scores WHERE r2 IS NOT NULL
    UNION ALL
    SELECT search_id, 'classification', candidate, fold, weighted_f1 FROM classification_scores
), complete AS (
    SELECT search_id, task, candidate, avg(score) AS mean_score
    FROM (SELECT *, count(DISTINCT fold) OVER (PARTITION BY search_id, task) AS folds FROM scores)
    GROUP BY ALL HAVING count(*) = max(folds)
)
SELECT *, (count(*) OVER (PARTITION BY search_id, task))::INT AS n_complete
FROM complete
QUALIFY row_number() OVER (PARTITION BY search_id, task ORDER BY round(mean_score, 9) DESC, candidate) = 1
