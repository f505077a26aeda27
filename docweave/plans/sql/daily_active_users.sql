-- Distinct askers and questions per UTC day, per lower-cased channel and over all channels.
WITH q AS (
    SELECT DISTINCT query_id, user_id, lower(channel) AS channel,
           CAST(received_at AT TIME ZONE 'UTC' AS DATE) AS day
    FROM questions_inbox
)
SELECT day, channel, count(DISTINCT user_id) AS users, count(*) AS questions FROM q GROUP BY day, channel
UNION ALL
SELECT day, 'all', count(DISTINCT user_id), count(*) FROM q GROUP BY day
