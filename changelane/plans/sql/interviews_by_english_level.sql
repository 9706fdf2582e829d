-- interviews_by_english_level: interviews and completions by English level at creation.
SELECT a.english_level, CAST(count(*) AS BIGINT) AS interviews, CAST(count(f.finished_datetime) AS BIGINT) AS completed
FROM {{candidate_as_of_interview}} a JOIN {{fct_interview}} f ON a.id = f.id
GROUP BY a.english_level
