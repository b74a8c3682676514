SELECT veglenkesekvensid, 'incidents' AS only_in, count(*) AS row_count, min(year) AS first_year,
       max(year) AS last_year
FROM incidents ANTI JOIN speed_limits USING (veglenkesekvensid) WHERE veglenkesekvensid IS NOT NULL
GROUP BY 1
UNION ALL
SELECT veglenkesekvensid, 'speed_limits', count(*), NULL, NULL
FROM speed_limits ANTI JOIN incidents USING (veglenkesekvensid) WHERE veglenkesekvensid IS NOT NULL
GROUP BY 1
