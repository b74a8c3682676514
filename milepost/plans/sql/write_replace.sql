WITH fresh AS MATERIALIZED (SELECT * EXCLUDE (record_id) FROM {{current_objects}})
SELECT * FROM fresh UNION ALL SELECT * FROM speed_limits WHERE NOT EXISTS (FROM fresh)
