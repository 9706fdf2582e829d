-- between_interviews_trap: General completed to the next Technical creation, by join and rank.
WITH p AS (SELECT * FROM {{trap_status_pivot}} s),
m AS (
  SELECT g.id, g.candidate_id, g.completed_at, min(t.created_at) AS next_created
  FROM p g JOIN p t ON g.candidate_id = t.candidate_id AND t.type = 'Technical' AND t.created_at > g.completed_at
  WHERE g.type = 'General' AND g.completed_at IS NOT NULL
  GROUP BY g.id, g.candidate_id, g.completed_at
),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY candidate_id, completed_at) AS rn FROM m)
SELECT candidate_id, 'GI_completed_to_TI_created' AS interview_time_trap_name,
  CAST(floor(epoch_us(next_created) / 1000000) - floor(epoch_us(completed_at) / 1000000) AS DOUBLE) / 3600 AS trap_duration,
  completed_at AS trap_start_datetime, next_created AS trap_end_datetime, id AS trap_start_interview_id
FROM r WHERE rn = 1
