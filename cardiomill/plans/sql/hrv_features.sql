-- with: beats
SELECT session_id, count(*) AS n_beats, sqrt(avg(rr_change ^ 2)) / 300 AS rmssd, stddev_pop(rr) / 300 AS sdnn,
       100 * count(*) FILTER (rr_change > 15) / nullif(count(rr), 0) AS pnn50
FROM beats GROUP BY session_id
