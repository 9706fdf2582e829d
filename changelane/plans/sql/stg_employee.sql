-- stg_employee: typed version history of the employees change log.
WITH d AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY try_cast(_offset AS BIGINT)
      ORDER BY try_cast(_updated_micros AS BIGINT) DESC) AS _rn
    FROM employees) WHERE _rn = 1
), v AS (
  SELECT *, try_cast(_updated_micros AS BIGINT) AS row_valid_from,
    coalesce(lead(try_cast(_updated_micros AS BIGINT)) OVER (
      PARTITION BY employee_id
      ORDER BY try_cast(_updated_micros AS BIGINT), try_cast(_offset AS BIGINT)),
      9558613439000000) AS row_valid_to
  FROM d
)
SELECT try_cast(_offset AS BIGINT) AS "offset", employee_id AS id, job_function_id, primary_skill_id, production_category, employment_status, org_category, org_category_type,
  DATE '1970-01-01' + CAST(floor(try_cast(work_start_micros AS BIGINT) / 86400000000) AS INTEGER) AS work_start_date,
  DATE '1970-01-01' + CAST(floor(try_cast(work_end_micros AS BIGINT) / 86400000000) AS INTEGER) AS work_end_date,
  try_cast(is_active AS BOOLEAN) AS is_active,
  make_timestamp(try_cast(_created_micros AS BIGINT)) AS created_at,
  make_timestamp(try_cast(_updated_micros AS BIGINT)) AS updated_at,
  row_valid_from, row_valid_to, CAST(row_valid_to = 9558613439000000 AS INTEGER) AS row_is_active
FROM v
WHERE employee_id IS NOT NULL
