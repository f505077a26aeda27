-- Citations whose file was missing when served, or has since been deleted or changed.
WITH c AS (
    SELECT DISTINCT response_id, served_at, unnest(sources).path AS path
    FROM endpoint_log WHERE status = 'ok' AND sources IS NOT NULL
), ordered AS (
    SELECT path, event_time, upload_id, op, content,
           row_number() OVER (PARTITION BY path ORDER BY event_time, upload_id) AS seq
    FROM file_uploads
), then_state AS (
    SELECT c.response_id, c.path, c.served_at,
           (SELECT arg_max(struct_pack(upload_id := o.upload_id, op := o.op), o.seq)
            FROM ordered o WHERE o.path = c.path AND o.event_time <= c.served_at) AS st
    FROM c
), now_state AS (
    SELECT path, arg_max(struct_pack(upload_id := upload_id, op := op), seq) AS st FROM ordered GROUP BY path
), j AS (
    SELECT t.response_id, t.path, t.served_at,
           coalesce(t.st.op = 'put', false) AS present_then,
           coalesce(n.st.op = 'put', false) AS present_now,
           t.st.upload_id AS then_id, n.st.upload_id AS now_id
    FROM then_state t LEFT JOIN now_state n USING (path)
)
SELECT response_id, path, served_at,
       CASE WHEN NOT present_then THEN 'missing'
            WHEN NOT present_now THEN 'deleted'
            ELSE 'changed' END AS state
FROM j
WHERE NOT present_then OR NOT present_now
   OR (then_id <> now_id AND (SELECT sha256(content) FROM file_uploads WHERE upload_id = then_id)
                          <> (SELECT sha256(content) FROM file_uploads WHERE upload_id = now_id))
