-- check_dirty_statuses: staged versions whose status starts or ends with an underscore.
SELECT id, status FROM {{stg_interview}} s WHERE regexp_matches(status, '^_|_$')
