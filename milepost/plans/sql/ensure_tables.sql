WITH described AS (
    SELECT 'hendelser' AS table_name, column_name, row_number() OVER () AS place, column_type,
           (SELECT count(*) FROM incidents) AS row_count
    FROM (DESCRIBE incidents)
    UNION ALL
    SELECT 'vegobjekter_fartsgrense', column_name, row_number() OVER (), column_type,
           (SELECT count(*) FROM speed_limits)
    FROM (DESCRIBE speed_limits))
SELECT table_name, column_name, place::INTEGER AS column_no,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
           ELSE lower(column_type) END AS data_type,
       row_count
FROM described
