-- Overlapping chunks of 500 code points starting every 400, with SHA-256 of each.
WITH d AS (
    SELECT doc_id, text, 1 + greatest(0, CAST(ceil((length(text) - 500) / 400.0) AS BIGINT)) AS n
    FROM documents
    WHERE text IS NOT NULL AND length(text) > 0
), c AS (
    SELECT doc_id, text, unnest(range(n)) AS i FROM d
)
SELECT doc_id,
       CAST(i AS INTEGER) AS chunk_no,
       CAST(i * 400 AS INTEGER) AS start,
       substr(text, CAST(i * 400 + 1 AS BIGINT), 500) AS text,
       sha256(substr(text, CAST(i * 400 + 1 AS BIGINT), 500)) AS content_hash
FROM c
