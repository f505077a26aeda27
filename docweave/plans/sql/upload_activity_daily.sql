-- Daily puts, deletes, bytes and distinct paths per department folder.
WITH assigned AS (
    SELECT u.upload_id, arg_max(f.folder, length(f.folder)) AS folder
    FROM file_uploads u LEFT JOIN folders f ON starts_with(u.path, f.folder || '/')
    GROUP BY u.upload_id
)
SELECT CAST(u.event_time AT TIME ZONE 'UTC' AS DATE) AS day,
       a.folder,
       count(*) FILTER (WHERE u.op = 'put') AS puts,
       count(*) FILTER (WHERE u.op = 'delete') AS deletes,
       coalesce(sum(u.length) FILTER (WHERE u.op = 'put'), 0) AS bytes,
       count(DISTINCT u.path) AS distinct_paths
FROM file_uploads u JOIN assigned a USING (upload_id)
GROUP BY 1, 2
