-- with: predictions, residuals
, shapes AS (
    SELECT search_id, candidate, min(residual) AS lowest, max(residual) AS highest,
           stddev_samp(residual) * pow(count(*), -0.2) AS bandwidth
    FROM residuals GROUP BY ALL HAVING lowest < highest
), grid AS (
    SELECT *, lowest + k * (highest - lowest) / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS k FROM shapes)
)
SELECT search_id, candidate, k, x, bandwidth,
       avg(exp(-0.5 * pow((x - residual) / bandwidth, 2)) / (bandwidth * sqrt(2 * pi()))) AS density
FROM grid JOIN residuals USING (search_id, candidate) GROUP BY ALL
