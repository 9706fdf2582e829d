-- dim_employee: every employee version with work dates and timestamp validity bounds.
SELECT "offset" AS _offset, id, job_function_id, primary_skill_id, production_category, employment_status,
  org_category, org_category_type, work_start_date, work_end_date, is_active,
  make_timestamp(row_valid_from) AS valid_from_datetime, make_timestamp(row_valid_to) AS valid_to_datetime
FROM {{stg_employee}} s
