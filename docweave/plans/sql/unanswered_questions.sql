-- Questions with no successful response, their attempts and the latest status.
WITH q AS (SELECT DISTINCT query_id, user_id, received_at FROM questions_inbox),
a AS (
    SELECT query_id, count(*) AS attempts, bool_or(status = 'ok') AS any_ok,
           arg_max(status, (served_at, response_id)) AS last_status
    FROM endpoint_log GROUP BY query_id
)
SELECT q.query_id, q.user_id, q.received_at, coalesce(a.attempts, 0) AS attempts, a.last_status
FROM q LEFT JOIN a USING (query_id)
WHERE NOT coalesce(a.any_ok, false)
