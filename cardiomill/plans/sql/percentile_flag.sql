-- with: predictions, residuals
, sorted AS (
    SELECT search_id, candidate, list(residual ORDER BY residual) AS v, count(*) - 1 AS a, 39 * (count(*) - 1) AS b
    FROM residuals GROUP BY ALL
), limits AS (
    SELECT search_id, candidate,
           v[a // 40 + 1] + (v[(a + 39) // 40 + 1] - v[a // 40 + 1]) * (a % 40 / 40) AS low,
           v[b // 40 + 1] + (v[(b + 39) // 40 + 1] - v[b // 40 + 1]) * (b % 40 / 40) AS high
    FROM sorted
)
SELECT search_id, candidate, row_id, residual,
       if(residual < low, 'low', 'high') AS side, if(residual < low, low, high) AS threshold
FROM residuals JOIN limits USING (search_id, candidate)
WHERE residual NOT BETWEEN low AND high
