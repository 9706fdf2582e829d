-- interviews_by_weekday: interview creation by weekday, Sunday = 0, within the 2020-2029 calendar.
WITH d AS (
  SELECT CAST(range AS DATE) AS date FROM range(DATE '2020-01-01', DATE '2030-01-01', INTERVAL 1 DAY)
)
SELECT CAST(dayofweek(d.date) AS INTEGER) AS day_of_week, strftime(d.date, '%a') AS day_name,
  isodow(d.date) >= 6 AS is_weekend, CAST(count(*) AS BIGINT) AS interviews,
  CAST(count(f.finished_datetime) AS BIGINT) AS completed
FROM {{fct_interview}} f JOIN d ON f.created_date = d.date
GROUP BY 1, 2, 3
