-- candidate_state_as_of: candidate versions valid at 2024-07-01 00:00:00.
SELECT id, _offset, primary_skill_id, staffing_status, english_level, job_function_id
FROM {{dim_candidate}} d
WHERE id IS NOT NULL AND valid_from_datetime <= TIMESTAMP '2024-07-01 00:00:00'
  AND TIMESTAMP '2024-07-01 00:00:00' < valid_to_datetime
