-- Each user's final rating of each question.
SELECT query_id, user_id,
       arg_max(rating, (given_at, feedback_id)) AS rating,
       max(given_at) AS given_at,
       arg_max(feedback_id, (given_at, feedback_id)) AS feedback_id,
       count(*) AS ratings
FROM feedback WHERE rating IS NOT NULL
GROUP BY query_id, user_id
