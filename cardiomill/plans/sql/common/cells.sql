cells AS (
    SELECT id, split, substr(name, 2)::INT AS j, CASE WHEN isfinite(x) THEN x END AS v
    FROM tabular_features UNPIVOT INCLUDE NULLS (x FOR name IN (COLUMNS('^x[0-9]+$')))
)
