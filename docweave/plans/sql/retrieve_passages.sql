-- Top 5 chunks of documents per benchmark question by hashed-token cosine (score > 0).
WITH d AS (
    SELECT doc_id, text, 1 + greatest(0, CAST(ceil((length(text) - 500) / 400.0) AS BIGINT)) AS n
    FROM documents WHERE text IS NOT NULL AND length(text) > 0
), chunks AS (
    SELECT doc_id, CAST(i AS INTEGER) AS chunk_no, substr(text, CAST(i * 400 + 1 AS BIGINT), 500) AS text
    FROM (SELECT doc_id, text, unnest(range(n)) AS i FROM d)
), items AS (
    SELECT 'c' AS side, doc_id AS a, chunk_no AS b, lower(text) AS t FROM chunks
    UNION ALL
    SELECT 'q', item_id, 0, lower(text) FROM benchmark WHERE text IS NOT NULL
), runs AS (
    SELECT side, a, b, unnest(regexp_extract_all(t, '[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]+')) AS r FROM items
), toks AS (
    SELECT DISTINCT side, a, b, token FROM (
        SELECT side, a, b, r AS token FROM runs WHERE length(r) = 1
        UNION ALL
        SELECT side, a, b, substr(r, CAST(i AS BIGINT), 2)
        FROM (SELECT side, a, b, r, unnest(range(1, length(r))) AS i FROM runs WHERE length(r) > 1)
        UNION ALL
        SELECT side, a, b, unnest(regexp_extract_all(
                   regexp_replace(t, '[\x{3040}-\x{30FF}\x{3400}-\x{9FFF}]+', ' ', 'g'), '[\p{L}\p{N}]+'))
        FROM items)
), weights AS (
    SELECT side, a, b, h % 256 AS bucket, sum(1 - 2 * ((h // 256) % 2)) AS w
    FROM (SELECT side, a, b, ('0x' || substr(md5(token), 1, 8))::BIGINT AS h FROM toks)
    GROUP BY ALL HAVING sum(1 - 2 * ((h // 256) % 2)) <> 0
), norms AS (
    SELECT side, a, b, sum(w * w) AS n2 FROM weights GROUP BY ALL
), dots AS (
    SELECT q.a AS query_id, c.a AS doc_id, c.b AS chunk_no, sum(q.w * c.w) AS dot
    FROM weights q JOIN weights c ON q.bucket = c.bucket AND q.side = 'q' AND c.side = 'c'
    GROUP BY ALL
), scored AS (
    SELECT query_id, doc_id, chunk_no,
           dot / sqrt(CAST(nq.n2 * nc.n2 AS DOUBLE)) AS score
    FROM dots
    JOIN norms nq ON nq.side = 'q' AND nq.a = dots.query_id
    JOIN norms nc ON nc.side = 'c' AND nc.a = dots.doc_id AND nc.b = dots.chunk_no
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, doc_id, chunk_no, score FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, doc_id, chunk_no) AS rank
    FROM scored WHERE score > 0)
WHERE rank <= 5
