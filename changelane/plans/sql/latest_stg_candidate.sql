-- latest_stg_candidate: the active version of every entity.
SELECT * FROM {{stg_candidate}} s WHERE row_is_active = 1
