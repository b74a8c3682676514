WITH links AS (
    SELECT DISTINCT nvdb_id, {{label}} AS label, link, link = veglenkesekvensid AS is_first
    FROM {{all_placements}})
SELECT year, label AS vegkategori, count(*) FILTER (is_first) AS first_link_pairs,
       count(*) AS all_link_pairs
FROM links JOIN incidents ON link = veglenkesekvensid
WHERE label IS NOT NULL
GROUP BY year, label
