-- Each object of each readable page, as flat columns.
WITH leaves AS (
    SELECT page_id, fetch_id, object_no,
           o ->> '$.id' AS nvdb_id,
           o ->> '$.lokasjon.vegsystemreferanser[0].vegsystem.vegkategori' AS vegkategori,
           o ->> '$.lokasjon.fylker[0]' AS fylke,
           o ->> '$.lokasjon.kommuner[0]' AS kommune,
           o ->> '$.lokasjon.stedfestinger[0].veglenkesekvensid' AS veglenkesekvensid,
           o ->> '$.metadata.startdato' AS startdato,
           o ->> '$.metadata.sist_modifisert' AS sist_modifisert,
           o ->> '$.geometri.wkt' AS geometri_wkt,
           list_filter(json_extract(o, '$.egenskaper[*]'),
                       lambda p: lower(p ->> '$.navn') = 'fartsgrense')[1] ->> '$.verdi'
                           AS fartsgrense
    FROM {{page_objects}})
SELECT * FROM {{typed: leaves}}
