residuals AS (
    SELECT search_id, candidate, row_id, y - prediction AS residual FROM predictions WHERE task = 'regression'
)
