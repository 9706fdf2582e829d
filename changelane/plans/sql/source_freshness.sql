-- source_freshness: verdicts as of 2025-06-01 for sources with a threshold.
WITH m AS (SELECT * FROM {{max_loaded_at}} x)
SELECT r.source_table, m.max_loaded_at, TIMESTAMP '2025-06-01 00:00:00' AS snapshotted_at,
  CASE
    WHEN r.error_after_days IS NOT NULL AND (m.max_loaded_at IS NULL
      OR TIMESTAMP '2025-06-01 00:00:00' - m.max_loaded_at > to_days(r.error_after_days)) THEN 'error'
    WHEN r.warn_after_days IS NOT NULL AND (m.max_loaded_at IS NULL
      OR TIMESTAMP '2025-06-01 00:00:00' - m.max_loaded_at > to_days(r.warn_after_days)) THEN 'warn'
    ELSE 'pass' END AS verdict
FROM freshness_rules r LEFT JOIN m ON m.source_table = r.source_table
WHERE r.warn_after_days IS NOT NULL OR r.error_after_days IS NOT NULL
