-- Responses per UTC hour and status, with each status's share of the hour.
WITH c AS (
    SELECT date_trunc('hour', served_at AT TIME ZONE 'UTC') AS hour, status, count(*) AS responses
    FROM endpoint_log GROUP BY 1, 2
)
SELECT hour, status, responses, responses / sum(responses) OVER (PARTITION BY hour) AS share FROM c
