SELECT * FROM speed_limits
UNION ALL
SELECT * EXCLUDE (record_id) FROM {{current_objects}} ANTI JOIN speed_limits USING (nvdb_id)
