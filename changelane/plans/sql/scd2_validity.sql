-- scd2_validity: validity intervals over the deduplicated employee log, NULL ids kept.
WITH d AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY try_cast(_offset AS BIGINT)
      ORDER BY try_cast(_updated_micros AS BIGINT) DESC) AS _rn
    FROM employees) WHERE _rn = 1
), v AS (
  SELECT try_cast(_offset AS BIGINT) AS _offset, employee_id, try_cast(_updated_micros AS BIGINT) AS row_valid_from,
    coalesce(lead(try_cast(_updated_micros AS BIGINT)) OVER (PARTITION BY employee_id
      ORDER BY try_cast(_updated_micros AS BIGINT), try_cast(_offset AS BIGINT)), 9558613439000000) AS row_valid_to
  FROM d
)
SELECT *, CAST(row_valid_to = 9558613439000000 AS INTEGER) AS row_is_active FROM v
