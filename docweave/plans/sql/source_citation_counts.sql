-- Citations of each file in successful answers per UTC month.
WITH c AS (
    SELECT response_id, served_at, unnest(sources) AS s, generate_subscripts(sources, 1) AS pos
    FROM endpoint_log WHERE status = 'ok' AND sources IS NOT NULL
)
SELECT CAST(date_trunc('month', served_at AT TIME ZONE 'UTC') AS DATE) AS month, s.path AS path,
       count(*) AS citations, count(DISTINCT response_id) AS answers,
       count(*) FILTER (WHERE pos = 1) AS top_citations, avg(s.score) AS mean_score
FROM c GROUP BY 1, 2
