-- interview_backlog_by_day: open interviews per status at the start of every calendar day.
WITH d AS (SELECT CAST(range AS DATE) AS date, epoch_us(range) AS at FROM range(TIMESTAMP '2020-01-01', TIMESTAMP '2030-01-01', INTERVAL 1 DAY))
SELECT d.date, v.status, CAST(count(*) AS BIGINT) AS interviews
FROM {{stg_interview}} v JOIN d ON v.row_valid_from <= d.at AND d.at < v.row_valid_to
WHERE v.id IS NOT NULL AND (v.status IS NULL OR v.status NOT IN ('COMPLETED', 'CANCELLED'))
GROUP BY 1, 2
