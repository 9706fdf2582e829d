-- filter_versions: candidate versions with staffing status exactly 'Available'.
SELECT "offset", id, staffing_status, row_valid_from, row_valid_to, row_is_active
FROM {{stg_candidate}} s WHERE staffing_status = 'Available'
