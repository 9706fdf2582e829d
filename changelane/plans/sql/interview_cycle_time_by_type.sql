-- interview_cycle_time_by_type: hours from creation to completion per type and month.
WITH h AS (
  SELECT type, CAST(date_trunc('month', created_datetime) AS DATE) AS month_start,
    (epoch_us(finished_datetime) // 1000000 - epoch_us(created_datetime) // 1000000) / 3600.0::DOUBLE AS hours
  FROM {{fct_interview}} f WHERE finished_datetime IS NOT NULL
)
SELECT type, month_start, CAST(count(*) AS BIGINT) AS completed, avg(hours) AS mean_hours, max(hours) AS max_hours
FROM h GROUP BY 1, 2
