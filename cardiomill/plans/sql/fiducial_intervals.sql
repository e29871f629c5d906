-- with: beats
SELECT session_id, measure, count(v) AS n, avg(v) AS mean, stddev_pop(v) AS std, median(v) AS median
FROM (
    SELECT session_id, unnest(['rr', 'qrs', 'qt', 'qq', 'ss', 'tt']) AS measure,
           unnest([rr, s - q, t - q, qq, ss, tt]) / 300 AS v
    FROM beats
)
GROUP BY ALL
