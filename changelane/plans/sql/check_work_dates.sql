-- check_work_dates: current employee records ending before they start.
SELECT id, work_start_date, work_end_date FROM {{latest_stg_employee}} s WHERE work_end_date < work_start_date
