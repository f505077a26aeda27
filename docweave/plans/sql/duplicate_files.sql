-- Groups of present files (any type, length > 0) with byte-identical content.
WITH ranked AS (
    SELECT upload_id, path, op, length,
           row_number() OVER (PARTITION BY path ORDER BY event_time DESC, upload_id DESC) AS rn
    FROM file_uploads
), present AS (
    SELECT path, upload_id, length FROM ranked WHERE rn = 1 AND op = 'put' AND length > 0
)
SELECT sha256(u.content) AS content_sha256,
       count(*) AS n_paths,
       list_sort(list(p.path)) AS paths,
       max(p.length) AS length
FROM present p JOIN file_uploads u USING (upload_id)
WHERE u.content IS NOT NULL
GROUP BY 1
HAVING count(*) >= 2
