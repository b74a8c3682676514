SELECT year, year BETWEEN 2022 AND 2026 AS is_open, count(*) AS record_count,
       count(DISTINCT file_id) AS file_count
FROM {{records}}
WHERE len(list_filter(names, lambda name: name = 'year')) = 1 AND NOT malformed AND year IS NOT NULL
GROUP BY year
