-- replay_audit: replayed, differing and moved offsets and surplus rows per raw log.
WITH o AS (
  SELECT 'candidates' AS t, _offset, count(*) AS n, count(DISTINCT c) AS nd, count(DISTINCT k) AS nk
    FROM (SELECT _offset, c, {'k': candidate_id} AS k FROM candidates c) GROUP BY _offset
  UNION ALL
  SELECT 'employees', _offset, count(*), count(DISTINCT c), count(DISTINCT k)
    FROM (SELECT _offset, c, {'k': employee_id} AS k FROM employees c) GROUP BY _offset
  UNION ALL
  SELECT 'interviews', _offset, count(*), count(DISTINCT c), count(DISTINCT k)
    FROM (SELECT _offset, c, {'k': id} AS k FROM interviews c) GROUP BY _offset
  UNION ALL
  SELECT 'skills', _offset, count(*), count(DISTINCT c), count(DISTINCT k)
    FROM (SELECT _offset, c, {'k': id} AS k FROM skills c) GROUP BY _offset
  UNION ALL
  SELECT 'job_functions', _offset, count(*), count(DISTINCT c), count(DISTINCT k)
    FROM (SELECT _offset, c, {'k': job_function_id} AS k FROM job_functions c) GROUP BY _offset
)
SELECT t AS table_name, CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS replayed_offsets,
  CAST(count(*) FILTER (WHERE nd > 1) AS BIGINT) AS differing_offsets,
  CAST(count(*) FILTER (WHERE nk > 1) AS BIGINT) AS moved_offsets,
  CAST(sum(n) - count(*) AS BIGINT) AS extra_rows
FROM o GROUP BY t
