-- dim_primary_skill: all current skills.
SELECT id, is_active, type, name, url, parent_id FROM {{latest_stg_skill}} s
