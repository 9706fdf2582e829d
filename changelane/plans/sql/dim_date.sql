-- dim_date: every day of the calendar with the interviews created on it and in its week.
WITH d AS (SELECT CAST(range AS DATE) AS date FROM range(DATE '2020-01-01', DATE '2030-01-01', INTERVAL 1 DAY)),
c AS (SELECT CAST(created_datetime AS DATE) AS date, count(*) AS n FROM {{_interview_creation}} i WHERE id IS NOT NULL GROUP BY 1),
j AS (SELECT d.date, CAST(coalesce(c.n, 0) AS BIGINT) AS n FROM d LEFT JOIN c ON c.date = d.date)
SELECT date, CAST(year(date) AS INT) AS year, CAST(quarter(date) AS INT) AS quarter, CAST(month(date) AS INT) AS month,
  CAST(day(date) AS INT) AS day, CAST(weekofyear(date) AS INT) AS week, CAST(dayofweek(date) AS INT) AS day_of_week,
  left(dayname(date), 3) AS day_name, left(monthname(date), 3) AS month_name, dayofweek(date) IN (0, 6) AS is_weekend,
  FALSE AS is_holiday, n AS interviews_created,
  CAST(sum(n) OVER (PARTITION BY date_trunc('week', date)) AS BIGINT) AS interviews_created_in_week
FROM j
