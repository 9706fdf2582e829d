-- interview_report_table: each interview with skills and job functions as recorded at its creation.
SELECT f.id, f.type, f.status, f.created_date, f.interview_duration, f.feedback_delay,
  c.english_level AS candidate_english_level, cs.name AS candidate_skill, cj.base_name AS candidate_job_function,
  cj.seniority_index AS candidate_seniority_index, e.org_category AS interviewer_org_category,
  es.name AS interviewer_skill, ej.base_name AS interviewer_job_function, ej.seniority_index AS interviewer_seniority_index
FROM {{fct_interview}} f
LEFT JOIN {{dim_candidate}} c ON c._offset = f.candidate_offset
LEFT JOIN {{dim_employee}} e ON e._offset = f.interviewer_offset
LEFT JOIN {{dim_primary_skill}} cs ON cs.id = c.primary_skill_id
LEFT JOIN {{dim_primary_skill}} es ON es.id = e.primary_skill_id
LEFT JOIN {{dim_job_function}} cj ON cj.id = c.job_function_id
LEFT JOIN {{dim_job_function}} ej ON ej.id = e.job_function_id
