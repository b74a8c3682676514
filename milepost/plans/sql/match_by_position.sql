SELECT id, year, (count(DISTINCT nvdb_id) OVER (PARTITION BY id, year))::INTEGER AS candidate_count,
       nvdb_id, vegkategori, fartsgrense
FROM incidents AS i
LEFT JOIN {{placements}} ON link = i.veglenkesekvensid AND relativ_posisjon BETWEEN low AND high
QUALIFY row_number()
    OVER (PARTITION BY id, year ORDER BY sist_modifisert DESC NULLS LAST, nvdb_id) = 1
