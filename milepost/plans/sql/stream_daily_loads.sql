SELECT created_at::DATE AS load_day, count(*) AS row_count,
       count(*) FILTER (year < year(created_at)) AS late_count,
       count(*) - count(veglenkesekvensid) AS no_link_count, min(year) AS oldest_year
FROM incidents
GROUP BY ALL
