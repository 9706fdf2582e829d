-- check_accepted_run_type: delivery modes outside ONLINE, ONSITE, MIXED with version counts.
SELECT run_type, CAST(count(*) AS BIGINT) AS row_count FROM {{stg_interview}} s
WHERE run_type IS NOT NULL AND run_type NOT IN ('ONLINE', 'ONSITE', 'MIXED') GROUP BY run_type
