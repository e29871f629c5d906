ecg_cells AS (
    SELECT id, y, j::INT AS j, CASE WHEN isfinite(x) THEN x::DOUBLE END AS v
    FROM (SELECT id, y, unnest(features) AS x, unnest(range(665)) AS j
          FROM ecg_features WHERE split = 'train' AND len(features) = 665)
)
