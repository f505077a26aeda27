-- Cell of every embeddings vector: nearest of the 16 non-zero vectors with the smallest md5 of vec_id.
WITH v AS (
    SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS e,
           list_dot_product(CAST(embedding AS DOUBLE[]), CAST(embedding AS DOUBLE[])) AS n2
    FROM embeddings
), cent AS (
    SELECT CAST(row_number() OVER (ORDER BY md5(CAST(vec_id AS VARCHAR)), vec_id) - 1 AS INTEGER) AS cell, e, n2
    FROM v WHERE e IS NOT NULL AND n2 > 0
    ORDER BY md5(CAST(vec_id AS VARCHAR)), vec_id LIMIT 16
), best AS (
    SELECT v.vec_id, cent.cell,
           row_number() OVER (PARTITION BY v.vec_id
                              ORDER BY list_dot_product(v.e, cent.e) / sqrt(v.n2 * cent.n2) DESC, cent.cell) AS r
    FROM v CROSS JOIN cent WHERE v.e IS NOT NULL AND v.n2 > 0
)
SELECT v.vec_id, coalesce(b.cell, -1) AS cell, v.n2 AS norm2, v.label
FROM v LEFT JOIN best b ON b.vec_id = v.vec_id AND b.r = 1
