-- with: beats
SELECT session_id, r, rr / 300 AS rr, rr_change / 300 AS rr_change FROM beats
