-- check_duplicate_offsets: raw offsets that occur more than once per log.
SELECT 'candidates' AS table_name, _offset, CAST(count(*) AS BIGINT) AS occurrences FROM candidates WHERE _offset IS NOT NULL GROUP BY _offset HAVING count(*) > 1 UNION ALL
SELECT 'employees', _offset, count(*) FROM employees WHERE _offset IS NOT NULL GROUP BY _offset HAVING count(*) > 1 UNION ALL
SELECT 'interviews', _offset, count(*) FROM interviews WHERE _offset IS NOT NULL GROUP BY _offset HAVING count(*) > 1 UNION ALL
SELECT 'skills', _offset, count(*) FROM skills WHERE _offset IS NOT NULL GROUP BY _offset HAVING count(*) > 1 UNION ALL
SELECT 'job_functions', _offset, count(*) FROM job_functions WHERE _offset IS NOT NULL GROUP BY _offset HAVING count(*) > 1
