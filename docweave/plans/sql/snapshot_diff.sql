-- Paths added, removed, changed or unchanged between the volume at two times.
WITH snap AS (
    SELECT t.label, u.path, u.upload_id, u.op, u.content,
           row_number() OVER (PARTITION BY t.label, u.path ORDER BY u.event_time DESC, u.upload_id DESC) AS rn
    FROM file_uploads u
    JOIN (VALUES ('old', TIMESTAMPTZ '2026-03-31 00:00:00+00'), ('new', TIMESTAMPTZ '2026-06-30 00:00:00+00')) t(label, cutoff)
      ON u.event_time <= t.cutoff
), present AS (
    SELECT label, path, upload_id, content FROM snap WHERE rn = 1 AND op = 'put'
), o AS (SELECT * FROM present WHERE label = 'old'),
   n AS (SELECT * FROM present WHERE label = 'new')
SELECT coalesce(o.path, n.path) AS path,
       CASE WHEN o.path IS NULL THEN 'added'
            WHEN n.path IS NULL THEN 'removed'
            WHEN o.upload_id = n.upload_id OR sha256(o.content) IS NOT DISTINCT FROM sha256(n.content) THEN 'unchanged'
            ELSE 'changed' END AS change,
       o.upload_id AS old_upload_id,
       n.upload_id AS new_upload_id
FROM o FULL OUTER JOIN n ON o.path = n.path
