-- latest_stg_interview: the active version of every entity.
SELECT * FROM {{stg_interview}} s WHERE row_is_active = 1
