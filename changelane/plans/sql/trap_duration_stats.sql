-- trap_duration_stats: monthly count, negatives, min, mean and max hours per trap.
SELECT interview_time_trap_name, CAST(date_trunc('month', trap_start_datetime) AS DATE) AS month_start,
  CAST(count(*) AS BIGINT) AS traps, CAST(count(*) FILTER (WHERE trap_duration < 0) AS BIGINT) AS negative,
  min(trap_duration) AS min_hours, avg(trap_duration) AS avg_hours, max(trap_duration) AS max_hours
FROM {{interview_time_trap}} t GROUP BY 1, 2
