-- max_loaded_at: newest change time of each raw log.
SELECT 'candidates' AS source_table, make_timestamp(max(try_cast(_updated_micros AS BIGINT))) AS max_loaded_at FROM candidates UNION ALL
SELECT 'employees', make_timestamp(max(try_cast(_updated_micros AS BIGINT))) FROM employees UNION ALL
SELECT 'interviews', make_timestamp(max(try_cast(_updated_micros AS BIGINT))) FROM interviews UNION ALL
SELECT 'skills', make_timestamp(max(try_cast(_updated_micros AS BIGINT))) FROM skills UNION ALL
SELECT 'job_functions', make_timestamp(max(try_cast(_updated_micros AS BIGINT))) FROM job_functions
