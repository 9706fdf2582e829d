-- Current interviews with the least created_at over each id's versions.
SELECT c.*, m.created_datetime
FROM {{latest_stg_interview}} c
LEFT JOIN (SELECT id, min(created_at) AS created_datetime FROM {{stg_interview}} s GROUP BY id) m ON c.id = m.id
