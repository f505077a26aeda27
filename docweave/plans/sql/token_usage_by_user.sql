-- Responses and token sums per user, UTC day and model.
WITH users AS (SELECT DISTINCT query_id, user_id FROM questions_inbox)
SELECT u.user_id, CAST(e.served_at AT TIME ZONE 'UTC' AS DATE) AS day, e.model,
       count(*) AS responses,
       coalesce(sum(e.prompt_tokens), 0) AS prompt_tokens,
       coalesce(sum(e.completion_tokens), 0) AS completion_tokens
FROM endpoint_log e LEFT JOIN users u USING (query_id)
GROUP BY 1, 2, 3
