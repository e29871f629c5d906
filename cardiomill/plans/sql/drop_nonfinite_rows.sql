SELECT id, y, len([v FOR v IN features IF v IS NULL OR NOT isfinite(v)])::INT AS n_bad,
       coalesce(len(features) = 665 AND n_bad = 0, false) AS kept
FROM ecg_features
