-- with: predictions, residuals
, spreads AS (
    SELECT search_id, candidate, count(*) AS n, min(residual) AS lowest, max(residual) - min(residual) AS span,
           quantile_cont(residual, 0.75) - quantile_cont(residual, 0.25) AS iqr
    FROM residuals GROUP BY ALL
), binned AS (
    SELECT *, if(span = 0, 1, ceil(greatest(log2(n) + 1, span * cbrt(n) / (2 * nullif(iqr, 0)))))::BIGINT AS n_bins,
           if(span = 0, 0, least(floor(n_bins * (residual - lowest) / span), n_bins - 1))::BIGINT AS bin
    FROM residuals JOIN spreads USING (search_id, candidate)
)
SELECT search_id, candidate, bin, n_bins, lowest + bin * span / n_bins AS low,
       lowest + (bin + 1) * span / n_bins AS high, count(*) AS n_rows
FROM binned GROUP BY ALL
