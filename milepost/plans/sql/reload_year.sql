WITH fresh AS MATERIALIZED (SELECT * FROM {{loaded: 2026}} WHERE year = 2026)
SELECT year, count(*) AS row_count, count(DISTINCT veglenkesekvensid) AS link_count
FROM (FROM incidents ANTI JOIN fresh USING (year) UNION ALL BY NAME FROM fresh)
GROUP BY year
