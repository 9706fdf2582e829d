-- stg_skill: typed version history of the skills change log.
WITH d AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY try_cast(_offset AS BIGINT)
      ORDER BY try_cast(_updated_micros AS BIGINT) DESC) AS _rn
    FROM skills) WHERE _rn = 1
), v AS (
  SELECT *, try_cast(_updated_micros AS BIGINT) AS row_valid_from,
    coalesce(lead(try_cast(_updated_micros AS BIGINT)) OVER (
      PARTITION BY id
      ORDER BY try_cast(_updated_micros AS BIGINT), try_cast(_offset AS BIGINT)),
      9558613439000000) AS row_valid_to
  FROM d
)
SELECT try_cast(_offset AS BIGINT) AS "offset", id, try_cast(is_active AS BOOLEAN) AS is_active, try_cast(is_primary AS BOOLEAN) AS is_primary,
  try_cast(is_key AS BOOLEAN) AS is_key, coalesce(trim(is_key_reason, ' ') <> '', false) AS is_key_reason,
  type, name, url, parent_id,
  make_timestamp(try_cast(_created_micros AS BIGINT)) AS created_at,
  make_timestamp(try_cast(_updated_micros AS BIGINT)) AS updated_at,
  row_valid_from, row_valid_to, CAST(row_valid_to = 9558613439000000 AS INTEGER) AS row_is_active
FROM v
WHERE name IS NOT NULL
