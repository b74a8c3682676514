SELECT * FROM speed_limits ORDER BY ALL NULLS LAST LIMIT 5
