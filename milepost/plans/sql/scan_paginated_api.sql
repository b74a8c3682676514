SELECT fetch_id, page_no, object_no, nvdb_id, vegkategori, fylke, kommune, veglenkesekvensid,
       startdato,
       sist_modifisert, geometri_wkt, fartsgrense
FROM {{fetched}}
