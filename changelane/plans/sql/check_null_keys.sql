-- check_null_keys: raw change rows without an entity key.
SELECT 'candidates' AS table_name, _offset FROM candidates WHERE candidate_id IS NULL UNION ALL
SELECT 'employees', _offset FROM employees WHERE employee_id IS NULL UNION ALL
SELECT 'interviews', _offset FROM interviews WHERE id IS NULL UNION ALL
SELECT 'skills', _offset FROM skills WHERE id IS NULL UNION ALL
SELECT 'job_functions', _offset FROM job_functions WHERE job_function_id IS NULL
