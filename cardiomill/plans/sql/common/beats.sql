beats AS (
    SELECT *, r - lag(r) OVER earlier AS rr, q - lag(q) OVER earlier AS qq,
           s - lag(s) OVER earlier AS ss, t - lag(t) OVER earlier AS tt,
           r - 2 * lag(r) OVER earlier + lag(r, 2) OVER earlier AS rr_change
    FROM (SELECT DISTINCT session_id, r, q, s, t FROM beat_marks)
    WINDOW earlier AS (PARTITION BY session_id ORDER BY r)
)
