-- Every upload with its version number, lateness, currency and size change.
SELECT upload_id, path, op, event_time,
       CAST(row_number() OVER (PARTITION BY path ORDER BY event_time, upload_id) AS INTEGER) AS version_no,
       coalesce(max(event_time) OVER (PARTITION BY path ORDER BY upload_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > event_time, false) AS is_late,
       (row_number() OVER (PARTITION BY path ORDER BY event_time DESC, upload_id DESC) = 1 AND op = 'put') AS is_current,
       CASE WHEN op = 'put' THEN length - (last_value(CASE WHEN op = 'put' THEN {'l': length} END IGNORE NULLS)
            OVER (PARTITION BY path ORDER BY event_time, upload_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)).l
       END AS size_change
FROM file_uploads
