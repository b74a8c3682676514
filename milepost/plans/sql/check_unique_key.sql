SELECT nvdb_id, count(*) AS row_count FROM speed_limits GROUP BY nvdb_id HAVING count(nvdb_id) > 1
