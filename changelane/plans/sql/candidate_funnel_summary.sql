-- candidate_funnel_summary: per candidate interviews, completed, cancelled and creation span.
SELECT l.candidate_id, CAST(count(*) AS BIGINT) AS interviews, CAST(count(f.finished_datetime) AS BIGINT) AS completed,
  CAST(count(f.cancelled_datetime) AS BIGINT) AS cancelled, min(f.created_datetime) AS first_created,
  max(f.created_datetime) AS last_created
FROM {{fct_interview}} f JOIN {{latest_stg_interview}} l ON f.id = l.id
WHERE l.candidate_id IS NOT NULL GROUP BY l.candidate_id
