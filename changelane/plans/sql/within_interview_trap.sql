-- within_interview_trap: hours from scheduled to started per pivot group.
SELECT candidate_id, 'scheduled_to_started' AS interview_time_trap_name,
  CAST(floor(epoch_us(in_progress_at) / 1000000) - floor(epoch_us(scheduled_at) / 1000000) AS DOUBLE) / 3600 AS trap_duration,
  scheduled_at AS trap_start_datetime, in_progress_at AS trap_end_datetime, id AS trap_start_interview_id
FROM {{trap_status_pivot}} s
WHERE scheduled_at IS NOT NULL AND in_progress_at IS NOT NULL
