-- late_change_report: versions older than some version of the same id with a smaller offset.
WITH s AS (SELECT "offset", id, updated_at FROM {{stg_interview}} x WHERE id IS NOT NULL),
e AS (
  SELECT a."offset", a.id, a.updated_at, max(b.updated_at) AS newest_earlier_at
  FROM s a JOIN s b ON a.id = b.id AND b."offset" < a."offset"
  GROUP BY a."offset", a.id, a.updated_at
)
SELECT * FROM e WHERE newest_earlier_at > updated_at
