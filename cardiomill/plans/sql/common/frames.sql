frames AS (
    SELECT name, t, pixels, label, count(*) AS copies FROM video_frames GROUP BY ALL
)
