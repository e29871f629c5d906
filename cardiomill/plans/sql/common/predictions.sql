predictions AS (
    SELECT DISTINCT * FROM fold_predictions WHERE isfinite(y) AND isfinite(prediction)
)
