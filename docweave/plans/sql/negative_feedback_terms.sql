-- The 50 tokens found in the most comments attached to unhelpful ratings.
WITH d AS (
    SELECT feedback_id, lower(comment) AS t FROM feedback WHERE rating = -1 AND comment IS NOT NULL
), runs AS (
    SELECT feedback_id, unnest(regexp_extract_all(t, '[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]+')) AS r FROM d
), toks AS (
    SELECT feedback_id, r AS token FROM runs WHERE length(r) = 1
    UNION ALL
    SELECT feedback_id, substr(r, CAST(i AS BIGINT), 2)
    FROM (SELECT feedback_id, r, unnest(range(1, length(r))) AS i FROM runs WHERE length(r) > 1)
    UNION ALL
    SELECT feedback_id, unnest(regexp_extract_all(
               regexp_replace(t, '[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]+', ' ', 'g'), '[\p{L}\p{N}]+'))
    FROM d
), per_token AS (
    SELECT token, count(DISTINCT feedback_id) AS comments, count(*) AS occurrences FROM toks GROUP BY token
)
SELECT CAST(row_number() OVER (ORDER BY comments DESC, occurrences DESC, token) AS INTEGER) AS rank,
       token, comments, occurrences
FROM per_token
ORDER BY comments DESC, occurrences DESC, token
LIMIT 50
