SELECT id, y, count(*) OVER (PARTITION BY y) AS class_size,
       count(*) OVER () / (count(DISTINCT y) OVER () * class_size) AS weight
FROM ecg_features WHERE split = 'train' AND y IS NOT NULL
