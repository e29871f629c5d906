signals AS (
    SELECT id, split, y, coalesce([v::DOUBLE FOR v IN samples IF v IS NOT NULL], []) AS signal FROM ecg_recordings
),
points AS (
    SELECT id, unnest(range(len(signal))) AS i, unnest(signal) AS v FROM signals
)
