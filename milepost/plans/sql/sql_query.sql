SELECT kommune, year, count(*) AS pair_count, count(DISTINCT veglenkesekvensid) AS link_count
FROM {{pairs}}
WHERE fartsgrense >= 70 AND year >= 2024 AND kommune IS NOT NULL
GROUP BY ALL
