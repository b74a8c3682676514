SELECT year, veglenkesekvensid, count(*) AS incident_estimate,
       (sum(count(*)) OVER (PARTITION BY year))::BIGINT AS year_total
FROM incidents
WHERE veglenkesekvensid IS NOT NULL
GROUP BY year, veglenkesekvensid
QUALIFY incident_estimate >= 0.005 * year_total
