WITH counties AS (SELECT veglenkesekvensid, min(fylke) AS fylke FROM speed_limits GROUP BY ALL)
SELECT fylke, year,
       (row_number() OVER (PARTITION BY fylke, year ORDER BY rand_float, id))::INTEGER AS sample_no,
       id, veglenkesekvensid, relativ_posisjon, vegvedlikehold, rand_float
FROM incidents JOIN counties USING (veglenkesekvensid)
WHERE fylke IS NOT NULL AND rand_float BETWEEN 0 AND 1
QUALIFY sample_no <= 20
