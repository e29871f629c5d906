WITH listed AS (
    SELECT name, CASE WHEN split <> 'train' THEN 'test' WHEN dataset = 'amateur' THEN 'amateur' ELSE 'expert' END
               AS annotator,
           h, w, (SELECT count(DISTINCT t) FROM video_frames f WHERE f.name = videos.name) AS n_frames,
           coalesce(len(labelled), 0)::INT AS n_labelled
    FROM videos
)
SELECT *, count(*) OVER peers AS group_videos, (sum(n_frames) OVER peers)::BIGINT AS group_frames,
       (sum(n_labelled) OVER peers)::BIGINT AS group_labelled
FROM listed WINDOW peers AS (PARTITION BY annotator)
