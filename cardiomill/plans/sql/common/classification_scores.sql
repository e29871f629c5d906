true_classes AS (
    SELECT search_id, candidate, fold, y AS class, count(*) AS support, count(*) FILTER (y = prediction) AS hits
    FROM predictions WHERE task = 'classification' GROUP BY ALL
),
predicted_classes AS (
    SELECT search_id, candidate, fold, prediction AS class, count(*) AS calls
    FROM predictions WHERE task = 'classification' GROUP BY ALL
),
class_scores AS (
    SELECT *, coalesce(hits / calls, 0) AS p, hits / support AS r
    FROM true_classes LEFT JOIN predicted_classes USING (search_id, candidate, fold, class)
),
classification_scores AS (
    SELECT search_id, candidate, fold, sum(support)::BIGINT AS n,
           sum(hits) / sum(support) AS accuracy,
           sum(support * p) / sum(support) AS weighted_precision,
           sum(support * r) / sum(support) AS weighted_recall,
           sum(CASE WHEN hits > 0 THEN support * 2 * p * r / (p + r) ELSE 0 END) / sum(support) AS weighted_f1
    FROM class_scores GROUP BY ALL
)
