-- Questions received more than an hour after they were asked (copies counted once).
SELECT DISTINCT query_id, user_id, asked_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(asked_at)) / 1000000.0) AS BIGINT) AS lateness_seconds
FROM questions_inbox
WHERE asked_at IS NOT NULL AND epoch_us(received_at) - epoch_us(asked_at) > 3600000000
