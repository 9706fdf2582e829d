-- latest_stg_skill: the active version of every entity.
SELECT * FROM {{stg_skill}} s WHERE row_is_active = 1
