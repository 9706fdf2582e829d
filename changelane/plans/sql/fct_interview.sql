-- fct_interview: current attributes, milestones, minute durations and point-in-time keys.
WITH cur AS (SELECT * FROM {{latest_stg_interview}} s),
p AS (SELECT * FROM {{milestone_pivot}} s),
dc AS (SELECT * FROM {{dim_candidate}} s),
de AS (SELECT * FROM {{dim_employee}} s),
f AS (
  SELECT cur.*, p.created_at AS created_datetime, p.requested_at, p.scheduled_at, p.started_at,
    p.feedback_provided_at, p.finished_at, p.cancelled_at
  FROM cur LEFT JOIN p ON cur.id = p.id
)
SELECT f.id, f.candidate_type, dc._offset AS candidate_offset, f.status, de._offset AS interviewer_offset,
  f.location, f.is_logged, f.is_media_available, f.run_type, f.type, f.media_status, f.invite_answer_status,
  CAST(f.created_datetime AS DATE) AS created_date, f.created_datetime,
  f.requested_at AS requested_datetime, f.scheduled_at AS scheduled_datetime, f.started_at AS started_datetime,
  f.finished_at AS finished_datetime, f.feedback_provided_at AS feedback_provided_datetime,
  f.cancelled_at AS cancelled_datetime,
  CAST(floor(epoch_us(f.feedback_provided_at) / 60000000) - floor(epoch_us(f.started_at) / 60000000) AS BIGINT) AS interview_duration,
  CAST(floor(epoch_us(f.finished_at) / 60000000) - floor(epoch_us(f.feedback_provided_at) / 60000000) AS BIGINT) AS feedback_delay
FROM f
LEFT JOIN dc ON dc.id = f.candidate_id AND dc.valid_from_datetime <= f.created_datetime AND f.created_datetime < dc.valid_to_datetime
LEFT JOIN de ON de.id = f.interviewer_id AND de.valid_from_datetime <= f.created_datetime AND f.created_datetime < de.valid_to_datetime
