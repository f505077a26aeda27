-- Questions with two or more responses and how their attempts started and ended.
SELECT query_id, count(*) AS attempts,
       arg_min(status, (served_at, response_id)) AS first_status,
       arg_max(status, (served_at, response_id)) AS final_status,
       sum(latency_ms) AS total_latency_ms,
       (arg_max(status, (served_at, response_id)) = 'ok' AND count(*) FILTER (WHERE status <> 'ok') > 0) AS recovered
FROM endpoint_log
GROUP BY query_id
HAVING count(*) >= 2
