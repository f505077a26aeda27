-- Top 5 for each held-out query vector among corpus vectors in its 4 best cells.
WITH v AS (
    SELECT vec_id, CAST(embedding AS DOUBLE[]) AS e,
           list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) AS n2
    FROM embeddings WHERE embedding IS NOT NULL
), cent AS (
    SELECT CAST(row_number() OVER (ORDER BY md5(CAST(vec_id AS VARCHAR)), vec_id) - 1 AS INTEGER) AS cell, e, n2
    FROM v WHERE n2 > 0
    ORDER BY md5(CAST(vec_id AS VARCHAR)), vec_id LIMIT 16
), cells AS (
    SELECT vec_id, cell FROM (
        SELECT v.vec_id, cent.cell,
               row_number() OVER (PARTITION BY v.vec_id
                                  ORDER BY list_dot_product(v.e, cent.e) / sqrt(v.n2 * cent.n2) DESC, cent.cell) AS r
        FROM v CROSS JOIN cent WHERE v.vec_id >= 20 AND v.n2 > 0)
    WHERE r = 1
), probes AS (
    SELECT vec_id AS query_id, cell FROM (
        SELECT v.vec_id, cent.cell,
               row_number() OVER (PARTITION BY v.vec_id
                                  ORDER BY list_dot_product(v.e, cent.e) / sqrt(v.n2 * cent.n2) DESC, cent.cell) AS r
        FROM v CROSS JOIN cent WHERE v.vec_id < 20 AND v.n2 > 0)
    WHERE r <= 4
), scored AS (
    SELECT p.query_id, c.vec_id, list_dot_product(q.e, x.e) / sqrt(q.n2 * x.n2) AS score
    FROM probes p
    JOIN cells c ON c.cell = p.cell
    JOIN v q ON q.vec_id = p.query_id
    JOIN v x ON x.vec_id = c.vec_id
)
SELECT query_id, CAST(rank AS INTEGER) AS rank, vec_id, score FROM (
    SELECT *, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank FROM scored)
WHERE rank <= 5
