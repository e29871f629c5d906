distances AS (
    SELECT a.id, b.id AS donor, avg((a.v - b.v) ^ 2) AS distance
    FROM cells a JOIN cells b USING (j)
    WHERE b.split = 'train' AND a.v IS NOT NULL AND b.v IS NOT NULL GROUP BY ALL
),
nearest AS (
    SELECT gap.id, gap.j, min_by(given.v, (distance, donor), 5) AS given
    FROM cells gap JOIN distances USING (id) JOIN cells given ON given.id = donor AND given.j = gap.j
    WHERE gap.v IS NULL AND given.v IS NOT NULL GROUP BY ALL
),
neighbour_fills AS (
    SELECT id, split, j, v, coalesce(v, list_avg(given), mean) AS filled, coalesce(len(given), 0)::INT AS n_donors
    FROM cells JOIN training_columns USING (j) LEFT JOIN nearest USING (id, j)
)
