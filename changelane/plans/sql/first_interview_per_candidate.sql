-- first_interview_per_candidate: earliest interview per candidate and the count.
WITH i AS (SELECT id, candidate_id, created_datetime FROM {{_interview_creation}} s WHERE candidate_id IS NOT NULL)
SELECT candidate_id, min((created_datetime, id))[2] AS first_interview_id,
  min(created_datetime) AS first_created_datetime, CAST(count(DISTINCT id) AS BIGINT) AS interviews
FROM i GROUP BY candidate_id
