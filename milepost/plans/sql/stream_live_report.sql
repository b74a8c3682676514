WITH objects AS (SELECT veglenkesekvensid, {{label}} AS label FROM {{current_objects}})
SELECT year, label AS vegkategori, count(*) AS pair_count
FROM objects JOIN incidents USING (veglenkesekvensid)
WHERE label IS NOT NULL
GROUP BY ALL
