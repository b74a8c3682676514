SELECT 'incidents' AS table_name, count(*) AS row_count FROM incidents
UNION ALL
SELECT 'speed_limits', count(*) FROM speed_limits
