labelled_cells AS (
    SELECT id, y, j, v
    FROM cells JOIN (SELECT DISTINCT id, y FROM tabular_targets WHERE isfinite(y)) USING (id)
    WHERE split = 'train'
)
