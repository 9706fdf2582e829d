-- milestone_pivot: creation time and last time in each lifecycle status per interview.
SELECT id, min(created_at) AS created_at,
  max(CASE WHEN status = 'REQUESTED' THEN updated_at END) AS requested_at,
  max(CASE WHEN status = 'SCHEDULED' THEN updated_at END) AS scheduled_at,
  max(CASE WHEN status = 'IN_PROGRESS' THEN updated_at END) AS started_at,
  max(CASE WHEN status = 'PENDING_FEEDBACK' THEN updated_at END) AS feedback_provided_at,
  max(CASE WHEN status = 'COMPLETED' THEN updated_at END) AS finished_at,
  max(CASE WHEN status = 'CANCELLED' THEN updated_at END) AS cancelled_at
FROM {{stg_interview}} s GROUP BY id
