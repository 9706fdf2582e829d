-- interview_time_trap: the four configured traps stacked.
WITH p AS (SELECT * FROM {{trap_status_pivot}} s),
w AS (
  SELECT candidate_id, 'scheduled_to_started' AS n, scheduled_at AS s, in_progress_at AS e, id FROM p
    WHERE scheduled_at IS NOT NULL AND in_progress_at IS NOT NULL
  UNION ALL
  SELECT candidate_id, 'started_to_pending_feedback', in_progress_at, pending_feedback_at, id FROM p
    WHERE in_progress_at IS NOT NULL AND pending_feedback_at IS NOT NULL
  UNION ALL
  SELECT candidate_id, 'pending_feedback_to_completed', pending_feedback_at, completed_at, id FROM p
    WHERE pending_feedback_at IS NOT NULL AND completed_at IS NOT NULL
),
b AS (SELECT * FROM {{between_interviews_trap}} s)
SELECT candidate_id, n AS interview_time_trap_name,
  CAST(floor(epoch_us(e) / 1000000) - floor(epoch_us(s) / 1000000) AS DOUBLE) / 3600 AS trap_duration,
  s AS trap_start_datetime, e AS trap_end_datetime, id AS trap_start_interview_id
FROM w
UNION ALL
SELECT * FROM b
