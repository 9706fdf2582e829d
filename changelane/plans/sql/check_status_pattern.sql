-- check_status_pattern: raw interview rows whose status starts or ends with an underscore.
SELECT _offset, id, status FROM interviews WHERE regexp_matches(status, '^_|_$')
