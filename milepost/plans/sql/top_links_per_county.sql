WITH links AS (
    SELECT fylke, year, veglenkesekvensid, count(DISTINCT id) AS incident_count,
           max(fartsgrense) AS highest_limit
    FROM {{pairs}} WHERE fylke IS NOT NULL GROUP BY ALL)
SELECT fylke, year,
       (row_number() OVER (PARTITION BY fylke, year ORDER BY incident_count DESC,
           veglenkesekvensid))::INTEGER AS link_rank,
       veglenkesekvensid, incident_count, highest_limit
FROM links
QUALIFY link_rank <= 10
