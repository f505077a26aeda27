-- Citations of confidential files by answers to users outside the files' owner group.
WITH cited AS (
    SELECT DISTINCT response_id, query_id, served_at, unnest(sources).path AS path
    FROM endpoint_log WHERE status = 'ok'
), placed AS (
    SELECT c.*, f.folder, f.owner_group, f.confidential,
           row_number() OVER (PARTITION BY response_id, path ORDER BY length(f.folder) DESC) AS nth
    FROM cited c JOIN folders f ON starts_with(c.path, f.folder || '/')
), askers AS (
    SELECT DISTINCT query_id, user_id FROM questions_inbox
)
SELECT p.response_id, p.path, a.user_id, p.folder, p.owner_group, p.served_at
FROM placed p LEFT JOIN askers a USING (query_id)
WHERE p.nth = 1 AND p.confidential
  AND NOT EXISTS (SELECT 1 FROM user_groups g WHERE g.user_id = a.user_id AND g."group" = p.owner_group)
