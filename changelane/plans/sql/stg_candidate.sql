-- stg_candidate: typed version history of the candidates change log.
WITH d AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY try_cast(_offset AS BIGINT)
      ORDER BY try_cast(_updated_micros AS BIGINT) DESC) AS _rn
    FROM candidates) WHERE _rn = 1
), v AS (
  SELECT *, try_cast(_updated_micros AS BIGINT) AS row_valid_from,
    coalesce(lead(try_cast(_updated_micros AS BIGINT)) OVER (
      PARTITION BY candidate_id
      ORDER BY try_cast(_updated_micros AS BIGINT), try_cast(_offset AS BIGINT)),
      9558613439000000) AS row_valid_to
  FROM d
)
SELECT try_cast(_offset AS BIGINT) AS "offset", candidate_id AS id, primary_skill_id, staffing_status, english_level, job_function_id,
  make_timestamp(try_cast(_created_micros AS BIGINT)) AS created_at,
  make_timestamp(try_cast(_updated_micros AS BIGINT)) AS updated_at,
  row_valid_from, row_valid_to, CAST(row_valid_to = 9558613439000000 AS INTEGER) AS row_is_active
FROM v

