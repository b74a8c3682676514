-- The text behind the flat columns of each delivered object.
SELECT record_id,
       id AS nvdb_id,
       lokasjon.vegsystemreferanser[1].vegsystem.vegkategori AS vegkategori,
       lokasjon.fylker[1] AS fylke,
       lokasjon.kommuner[1] AS kommune,
       lokasjon.stedfestinger[1].veglenkesekvensid AS veglenkesekvensid,
       metadata.startdato AS startdato,
       metadata.sist_modifisert AS sist_modifisert,
       geometri.wkt AS geometri_wkt,
       list_filter(egenskaper, lambda p: lower(p.navn) = 'fartsgrense')[1].verdi AS fartsgrense
FROM road_objects
