WITH matches AS (
    SELECT id, year, i.veglenkesekvensid AS link, count(s.veglenkesekvensid) AS found,
           count(vegkategori) AS counted
    FROM incidents AS i LEFT JOIN speed_limits AS s ON i.veglenkesekvensid = s.veglenkesekvensid
    GROUP BY ALL)
SELECT year, count(*) AS incident_count,
       count(*) FILTER (link IS NULL) AS no_link,
       count(link) FILTER (found = 0) AS unmatched,
       count(*) FILTER (found > 0 AND counted = 0) AS no_category,
       count(*) FILTER (counted = 1) AS counted_once,
       count(*) FILTER (counted > 1) AS counted_often,
       sum(counted)::BIGINT AS pair_count
FROM matches
GROUP BY year
