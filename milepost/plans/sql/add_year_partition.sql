WITH added AS (SELECT * FROM {{loaded: 2027}} QUALIFY max(year) OVER (PARTITION BY file_id) = 2027)
SELECT year, count(id) + count(file_id) AS row_count, count(file_id) AS rows_added
FROM (FROM incidents UNION ALL BY NAME FROM added
      UNION ALL BY NAME SELECT unnest(range(2022, 2028))::INTEGER AS year)
GROUP BY year
