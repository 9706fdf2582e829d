-- normalize_status_values: distinct raw statuses, cleaned form and row counts.
SELECT status AS raw_status, regexp_replace(status, '^_+|_+$', '', 'g') AS normalized_status,
  CAST(count(*) AS BIGINT) AS row_count
FROM interviews GROUP BY status
