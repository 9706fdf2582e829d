-- trap_status_pivot: last time in each trap status per (id, candidate_id, type).
SELECT id, candidate_id, type, min(created_at) AS created_at,
  max(CASE WHEN status = 'SCHEDULED' THEN updated_at END) AS scheduled_at,
  max(CASE WHEN status = 'IN_PROGRESS' THEN updated_at END) AS in_progress_at,
  max(CASE WHEN status = 'PENDING_FEEDBACK' THEN updated_at END) AS pending_feedback_at,
  max(CASE WHEN status = 'COMPLETED' THEN updated_at END) AS completed_at
FROM {{stg_interview}} s GROUP BY id, candidate_id, type
