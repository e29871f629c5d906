-- with: signals
, centred AS (
    SELECT *, v - avg(v) OVER (PARTITION BY id) AS d FROM points
)
SELECT id, count(v)::INT AS n, max(v) AS maximum, min(v) AS minimum, avg(v) AS mean, stddev_pop(v) AS std,
       median(v) AS median, sum(v * v) AS energy,
       avg(d ^ 3) / nullif(avg(d ^ 2), 0) ^ 1.5 AS skewness, avg(d ^ 4) / nullif(avg(d ^ 2), 0) ^ 2 - 3 AS kurtosis,
       max(v) - min(v) AS value_range, sqrt(avg(v * v)) AS rms
FROM (SELECT id FROM signals) LEFT JOIN centred USING (id) GROUP BY id
