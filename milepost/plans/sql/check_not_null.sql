SELECT * FROM speed_limits WHERE nvdb_id IS NULL
