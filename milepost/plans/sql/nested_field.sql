SELECT record_id, id AS nvdb_id, metadata.startdato, metadata.sist_modifisert,
       geometri.wkt AS geometri_wkt
FROM road_objects
