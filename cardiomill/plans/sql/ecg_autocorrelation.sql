-- with: signals
, centred AS (
    SELECT id, i, v - avg(v) OVER (PARTITION BY id) AS d FROM points
), products AS (
    SELECT a.id, a.lag, sum(a.d * b.d) AS product
    FROM (SELECT *, unnest(range(50))::INT AS lag FROM centred) a JOIN centred b ON b.id = a.id AND b.i = a.i + a.lag
    GROUP BY ALL
)
SELECT id, lag, product / nullif(first(product) OVER (PARTITION BY id ORDER BY lag), 0) AS autocorrelation
FROM products
