SELECT ['municipality', 'county', NULL, 'all'][grouping(fylke, kommune) + 1] AS region_level,
       fylke, kommune, year, count(DISTINCT id) AS incident_count,
       count(DISTINCT veglenkesekvensid) AS link_count
FROM {{pairs}}
WHERE fylke IS NOT NULL AND kommune IS NOT NULL
GROUP BY year, ROLLUP (fylke, kommune)
