-- employee_headcount_by_month: active employees per unit at each month start of 2023-2024.
WITH m AS (SELECT CAST(range AS DATE) AS month_start FROM range(DATE '2023-01-01', DATE '2025-01-01', INTERVAL 1 MONTH))
SELECT m.month_start, d.org_category, CAST(count(DISTINCT d.id) AS BIGINT) AS headcount
FROM m JOIN {{dim_employee}} d
  ON d.valid_from_datetime <= CAST(m.month_start AS TIMESTAMP) AND CAST(m.month_start AS TIMESTAMP) < d.valid_to_datetime
WHERE d.is_active
GROUP BY m.month_start, d.org_category
