-- latest_stg_employee: the active version of every entity.
SELECT * FROM {{stg_employee}} s WHERE row_is_active = 1
