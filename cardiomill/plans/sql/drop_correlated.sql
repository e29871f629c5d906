-- with: ecg_cells
, filled AS (
    SELECT id, j, coalesce(v, avg(v) OVER same) AS x
    FROM ecg_cells WINDOW same AS (PARTITION BY j) QUALIFY min(v) OVER same < max(v) OVER same
), partners AS (
    SELECT a.j AS i, b.j FROM filled a JOIN filled b ON a.id = b.id AND a.j < b.j
    GROUP BY ALL HAVING abs(corr(a.x, b.x)) > 0.9
)
SELECT j, count(i)::INT AS n_partners, min(i) AS first_partner, count(i) > 0 AS dropped
FROM (SELECT unnest(range(665))::INT AS j) LEFT JOIN partners USING (j) GROUP BY j
