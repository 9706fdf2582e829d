-- candidate_change_log: attributes that changed from each candidate version's predecessor.
WITH s AS (
  SELECT "offset", id, primary_skill_id, staffing_status, english_level, job_function_id,
    lag("offset") OVER w AS previous_offset,
    lag(primary_skill_id) OVER w AS p1, lag(staffing_status) OVER w AS p2,
    lag(english_level) OVER w AS p3, lag(job_function_id) OVER w AS p4,
    row_number() OVER w AS rn
  FROM {{stg_candidate}} x WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY updated_at, "offset")
)
SELECT "offset", id, previous_offset,
  list_filter([
    CASE WHEN primary_skill_id IS DISTINCT FROM p1 THEN 'primary_skill_id' END,
    CASE WHEN staffing_status IS DISTINCT FROM p2 THEN 'staffing_status' END,
    CASE WHEN english_level IS DISTINCT FROM p3 THEN 'english_level' END,
    CASE WHEN job_function_id IS DISTINCT FROM p4 THEN 'job_function_id' END], lambda x: x IS NOT NULL) AS changed_columns
FROM s WHERE rn > 1
