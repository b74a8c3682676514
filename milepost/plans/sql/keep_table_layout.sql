WITH limits AS (SELECT *, row_number() OVER () AS limit_row FROM {{ingested}})
SELECT fylke, kommune,
       count(DISTINCT limit_row) AS limit_rows,
       count(DISTINCT veglenkesekvensid) AS link_count,
       count(year) AS pair_count
FROM limits LEFT JOIN {{stored_and_loaded}} USING (veglenkesekvensid)
GROUP BY ALL
