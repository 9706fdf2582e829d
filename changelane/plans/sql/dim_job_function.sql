-- dim_job_function: current job functions, active or not.
SELECT id, base_name, category, is_active, level, track, seniority_level, seniority_index
FROM {{latest_stg_job_function}} s
