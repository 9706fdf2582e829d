-- check_job_function_ranges: staged job function values outside their ranges.
SELECT "offset", id, 'level' AS column_name, level AS value FROM {{stg_job_function}} s WHERE level < 0 OR level > 10
UNION ALL
SELECT "offset", id, 'seniority_index', seniority_index FROM {{stg_job_function}} s WHERE seniority_index < 0 OR seniority_index > 100
