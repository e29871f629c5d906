-- with: beats
, rates AS (
    SELECT session_id,
           avg(18000 / rr) OVER (PARTITION BY session_id ORDER BY r ROWS BETWEEN 1 PRECEDING AND 1 FOLLOWING) AS rate
    FROM beats WHERE 18000 / rr BETWEEN 40 AND 200
)
SELECT session_id, count(rate) AS n_rates, avg(rate) AS mean_rate, stddev_pop(rate) AS std_rate,
       median(rate) AS median_rate
FROM (SELECT DISTINCT session_id FROM beat_marks) LEFT JOIN rates USING (session_id) GROUP BY session_id
