-- with: predictions, regression_scores, classification_scores
SELECT search_id, candidate, metric, count(*)::INT AS n_folds, avg(score) AS mean, stddev_pop(score) AS std
FROM (
    SELECT search_id, candidate, unnest(['r2', 'mae', 'rmse']) AS metric, unnest([r2, mae, rmse]) AS score
    FROM regression_scores
    UNION ALL
    SELECT search_id, candidate, unnest(['accuracy', 'precision', 'recall', 'f1']),
           unnest([accuracy, weighted_precision, weighted_recall, weighted_f1])
    FROM classification_scores
)
WHERE score IS NOT NULL GROUP BY ALL
