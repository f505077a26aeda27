-- Final helpful and unhelpful votes per file cited by the rated response.
WITH finals AS (
    SELECT query_id, user_id,
           arg_max(rating, (given_at, feedback_id)) AS rating,
           arg_max(response_id, (given_at, feedback_id)) AS response_id
    FROM feedback WHERE rating IS NOT NULL GROUP BY query_id, user_id
), latest_ok AS (
    SELECT query_id, arg_max(response_id, (served_at, response_id)) AS response_id
    FROM endpoint_log WHERE status = 'ok' GROUP BY query_id
), rated AS (
    SELECT f.rating, coalesce(f.response_id, l.response_id) AS rid
    FROM finals f LEFT JOIN latest_ok l USING (query_id)
), votes AS (
    SELECT r.rating, unnest(list_distinct(list_transform(e.sources, lambda s: s.path))) AS path
    FROM rated r JOIN endpoint_log e ON e.response_id = r.rid
)
SELECT path, count(*) FILTER (WHERE rating = 1) AS up, count(*) FILTER (WHERE rating = -1) AS down,
       count(*) FILTER (WHERE rating = 1) - count(*) FILTER (WHERE rating = -1) AS net
FROM votes GROUP BY path
