-- When each present file under a retention rule falls due, seen from the log's latest event time.
WITH cutoff AS (SELECT max(event_time) AS t FROM file_uploads),
ranked AS (
    SELECT upload_id, path, op, event_time,
           row_number() OVER (PARTITION BY path ORDER BY event_time DESC, upload_id DESC) AS rn
    FROM file_uploads
), present AS (
    SELECT path, event_time AS modified FROM ranked WHERE rn = 1 AND op = 'put'
), assigned AS (
    SELECT p.path, p.modified, arg_max(f.folder, length(f.folder)) AS folder
    FROM present p LEFT JOIN folders f ON starts_with(p.path, f.folder || '/')
    GROUP BY p.path, p.modified
), dated AS (
    SELECT a.path, a.folder, f.retention_days, a.modified,
           a.modified + to_days(f.retention_days) AS expires_at
    FROM assigned a JOIN folders f ON f.folder = a.folder
    WHERE f.retention_days IS NOT NULL
)
SELECT path, folder, retention_days, modified, expires_at,
       CAST(floor((epoch_us(expires_at) - epoch_us((SELECT t FROM cutoff))) / 86400000000.0) AS BIGINT) AS days_left
FROM dated
