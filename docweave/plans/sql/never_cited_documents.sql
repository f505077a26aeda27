-- Current Word files never cited by any response, with their folder.
WITH ranked AS (
    SELECT upload_id, path, op, event_time, length, regexp_extract(path, '[^/]*$') AS name,
           row_number() OVER (PARTITION BY path ORDER BY event_time DESC, upload_id DESC) AS rn
    FROM file_uploads
), files AS (
    SELECT path, ('0x' || substr(md5(path), 1, 15))::BIGINT AS doc_id, event_time AS modified
    FROM ranked
    WHERE rn = 1 AND op = 'put' AND length > 0 AND ends_with(lower(name), '.docx')
      AND NOT starts_with(name, '~$') AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')
), cited AS (
    SELECT DISTINCT unnest(sources).path AS path FROM endpoint_log WHERE sources IS NOT NULL
)
SELECT f.path, f.doc_id, f.modified, arg_max(fo.folder, length(fo.folder)) AS folder
FROM files f LEFT JOIN folders fo ON starts_with(f.path, fo.folder || '/')
WHERE f.path NOT IN (SELECT path FROM cited WHERE path IS NOT NULL)
GROUP BY f.path, f.doc_id, f.modified
