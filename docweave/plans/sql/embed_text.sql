-- Signed hashed token weights (256 buckets) of each document text, non-zero rows only.
WITH d AS (
    SELECT doc_id, lower(text) AS t FROM documents WHERE text IS NOT NULL
), runs AS (
    SELECT doc_id, unnest(regexp_extract_all(t, '[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]+')) AS r FROM d
), pieces AS (
    SELECT doc_id, r AS token FROM runs WHERE length(r) = 1
    UNION ALL
    SELECT doc_id, substr(r, CAST(i AS BIGINT), 2) AS token
    FROM (SELECT doc_id, r, unnest(range(1, length(r))) AS i FROM runs WHERE length(r) > 1)
), words AS (
    SELECT doc_id, unnest(regexp_extract_all(
               regexp_replace(t, '[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]+', ' ', 'g'), '[\p{L}\p{N}]+')) AS token
    FROM d
), toks AS (
    SELECT DISTINCT doc_id, token FROM (SELECT * FROM pieces UNION ALL SELECT * FROM words)
), hashed AS (
    SELECT doc_id, ('0x' || substr(md5(token), 1, 8))::BIGINT AS h FROM toks
)
SELECT doc_id,
       CAST(h % 256 AS INTEGER) AS bucket,
       CAST(sum(1 - 2 * ((h // 256) % 2)) AS INTEGER) AS weight
FROM hashed
GROUP BY doc_id, h % 256
HAVING sum(1 - 2 * ((h // 256) % 2)) <> 0
