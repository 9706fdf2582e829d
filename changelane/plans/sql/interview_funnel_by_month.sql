-- interview_funnel_by_month: interviews per creation month and type reaching each milestone.
SELECT CAST(date_trunc('month', created_date) AS DATE) AS month_start, type,
  CAST(count(*) AS BIGINT) AS interviews, CAST(count(requested_datetime) AS BIGINT) AS requested,
  CAST(count(scheduled_datetime) AS BIGINT) AS scheduled, CAST(count(started_datetime) AS BIGINT) AS started,
  CAST(count(feedback_provided_datetime) AS BIGINT) AS feedback_provided,
  CAST(count(finished_datetime) AS BIGINT) AS finished, CAST(count(cancelled_datetime) AS BIGINT) AS cancelled
FROM {{fct_interview}} f GROUP BY 1, 2
