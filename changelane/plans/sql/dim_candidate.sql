-- dim_candidate: every candidate version with timestamp validity bounds.
SELECT "offset" AS _offset, id, primary_skill_id, staffing_status, english_level, job_function_id,
  make_timestamp(row_valid_from) AS valid_from_datetime, make_timestamp(row_valid_to) AS valid_to_datetime
FROM {{stg_candidate}} s
