-- check_interview_durations: fact rows with a negative duration or feedback delay.
SELECT id, interview_duration, feedback_delay FROM {{fct_interview}} f
WHERE interview_duration < 0 OR feedback_delay < 0
