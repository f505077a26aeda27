-- Paths present in the volume (no time limit) and the upload holding each.
WITH ranked AS (
    SELECT upload_id, path, op, event_time, length,
           row_number() OVER (PARTITION BY path ORDER BY event_time DESC, upload_id DESC) AS rn,
           count(*) FILTER (WHERE op = 'put') OVER (PARTITION BY path) AS versions
    FROM file_uploads
)
SELECT path, upload_id, event_time AS modified, length, versions
FROM ranked
WHERE rn = 1 AND op = 'put'
