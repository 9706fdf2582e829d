-- apply_column_mapping: raw job function rows renamed and cast, no history.
SELECT try_cast(_offset AS BIGINT) AS "offset", job_function_id AS id, base_name, category,
  try_cast(is_active AS BOOLEAN) AS is_active, try_cast(nullif(trim(level), '') AS BIGINT) AS level, track,
  seniority_level, try_cast(nullif(trim(seniority_index), '') AS BIGINT) AS seniority_index,
  make_timestamp(try_cast(_created_micros AS BIGINT)) AS created_at,
  make_timestamp(try_cast(_updated_micros AS BIGINT)) AS updated_at
FROM job_functions
