-- with: signals
SELECT y, ((i - 1000) // 10)::INT AS k, id, k / 30 AS seconds, v / 1000 AS millivolts
FROM (SELECT y, min(id) AS id FROM signals WHERE split = 'train' AND y IS NOT NULL GROUP BY y) JOIN points USING (id)
WHERE i BETWEEN 1000 AND 6990 AND i % 10 = 0
