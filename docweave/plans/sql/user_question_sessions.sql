-- Sessions of each user's questions separated by more than 30 minutes of silence.
WITH q AS (
    SELECT DISTINCT query_id, user_id, coalesce(asked_at, received_at) AS t
    FROM questions_inbox WHERE user_id IS NOT NULL
), g AS (
    SELECT *, CASE WHEN lag(t) OVER w IS NULL OR epoch_us(t) - epoch_us(lag(t) OVER w) > 1800000000
                   THEN 1 ELSE 0 END AS s
    FROM q WINDOW w AS (PARTITION BY user_id ORDER BY t, query_id)
), n AS (
    SELECT *, sum(s) OVER (PARTITION BY user_id ORDER BY t, query_id ROWS UNBOUNDED PRECEDING) AS session_no FROM g
)
SELECT user_id, CAST(session_no AS INTEGER) AS session_no, min(t) AS session_start, max(t) AS session_end,
       count(*) AS questions
FROM n GROUP BY user_id, session_no
