WITH in_force AS (
    SELECT * FROM {{flat_objects}}
    JOIN (SELECT DISTINCT year FROM incidents) ON year(startdato) <= year
    WHERE nvdb_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY nvdb_id, year
        ORDER BY startdato DESC, sist_modifisert DESC NULLS LAST, record_id DESC) = 1)
SELECT year, fartsgrense, count(*) AS pair_count, count(DISTINCT id) AS incident_count
FROM in_force JOIN incidents USING (veglenkesekvensid, year)
WHERE fartsgrense IS NOT NULL
GROUP BY ALL
