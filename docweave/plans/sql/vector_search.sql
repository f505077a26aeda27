-- Exact cosine top 5 of embeddings for the query vectors vec_id < 20 over the other rows.
WITH v AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e,
           list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) AS n2
    FROM embeddings WHERE embedding IS NOT NULL
), q AS (SELECT * FROM v WHERE vec_id < 20 AND n2 > 0),
   c AS (SELECT * FROM v WHERE vec_id >= 20 AND n2 > 0)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, score FROM (
    SELECT q.vec_id AS query_id, c.vec_id,
           list_dot_product(q.e, c.e) / sqrt(q.n2 * c.n2) AS score,
           row_number() OVER (PARTITION BY q.vec_id
                              ORDER BY list_dot_product(q.e, c.e) / sqrt(q.n2 * c.n2) DESC, c.vec_id) AS rank
    FROM q CROSS JOIN c)
WHERE rank <= 5
