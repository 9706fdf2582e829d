-- check_orphan_interview_refs: raw interview references to ids the raw logs never mention.
SELECT 'candidate_id' AS column_name, _offset, candidate_id AS value FROM interviews i
WHERE candidate_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM candidates c WHERE c.candidate_id = i.candidate_id)
UNION ALL
SELECT 'interviewer_id', _offset, interviewer_id FROM interviews i
WHERE interviewer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = i.interviewer_id)
