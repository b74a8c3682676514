SELECT veglenkesekvensid, count(*) // count(DISTINCT (id, year)) AS limit_rows,
       count(DISTINCT (id, year)) AS incident_rows, count(*) AS pair_count
FROM {{pairs}}
GROUP BY ALL
