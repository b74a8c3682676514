SELECT 'year=' || year AS folder_name, year, count(*) AS row_count FROM incidents GROUP BY year
