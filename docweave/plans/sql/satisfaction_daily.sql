-- Daily share of helpful final ratings per model of the rated response.
WITH finals AS (
    SELECT query_id, user_id,
           arg_max(rating, (given_at, feedback_id)) AS rating,
           max(given_at) AS given_at,
           arg_max(response_id, (given_at, feedback_id)) AS response_id
    FROM feedback WHERE rating IS NOT NULL GROUP BY query_id, user_id
), latest_ok AS (
    SELECT query_id, arg_max(response_id, (served_at, response_id)) AS response_id
    FROM endpoint_log WHERE status = 'ok' GROUP BY query_id
), rated AS (
    SELECT f.rating, f.given_at, e.model
    FROM finals f LEFT JOIN latest_ok l USING (query_id)
    JOIN endpoint_log e ON e.response_id = coalesce(f.response_id, l.response_id)
)
SELECT CAST(given_at AT TIME ZONE 'UTC' AS DATE) AS day, model, count(*) AS ratings,
       count(*) FILTER (WHERE rating = 1) AS helpful,
       count(*) FILTER (WHERE rating = 1) / count(*) AS share
FROM rated GROUP BY 1, 2
