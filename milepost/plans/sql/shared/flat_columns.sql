-- The nine speed-limit columns of a relation.
SELECT nvdb_id, vegkategori, fylke, kommune, veglenkesekvensid, startdato, sist_modifisert,
       geometri_wkt, fartsgrense
FROM $ARG
