SELECT year, count(*) AS row_count, count(file_id) AS rows_added
FROM (FROM incidents UNION ALL BY NAME FROM {{loaded: 2026}})
GROUP BY year
