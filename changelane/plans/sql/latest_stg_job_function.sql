-- latest_stg_job_function: the active version of every entity.
SELECT * FROM {{stg_job_function}} s WHERE row_is_active = 1
