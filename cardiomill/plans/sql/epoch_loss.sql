SELECT run_id, epoch, count(*) AS n_batches, avg(loss) AS mean_loss
FROM (
    SELECT * FROM training_log WHERE isfinite(loss)
    QUALIFY row_number() OVER (PARTITION BY run_id, epoch, batch ORDER BY logged_at DESC, loss DESC) = 1
)
GROUP BY ALL
