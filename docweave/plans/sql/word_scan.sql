-- Current Word files of the volume with stable document ids.
WITH ranked AS (
    SELECT upload_id, path, op, event_time, length,
           regexp_extract(path, '[^/]*$') AS name,
           row_number() OVER (PARTITION BY path ORDER BY event_time DESC, upload_id DESC) AS rn
    FROM file_uploads
)
SELECT path,
       ('0x' || substr(md5(path), 1, 15))::BIGINT AS doc_id,
       upload_id,
       event_time AS modified,
       length
FROM ranked
WHERE rn = 1 AND op = 'put' AND length > 0
  AND ends_with(lower(name), '.docx')
  AND NOT starts_with(name, '~$') AND NOT starts_with(name, '.') AND NOT starts_with(name, '_')
