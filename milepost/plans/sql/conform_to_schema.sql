SELECT f.* EXCLUDE (record_id),
       nullif(concat_ws('; ',
           CASE WHEN f.nvdb_id IS NULL THEN 'nvdb_id=' || l.nvdb_id END,
           CASE WHEN f.fylke IS NULL THEN 'fylke=' || l.fylke END,
           CASE WHEN f.kommune IS NULL THEN 'kommune=' || l.kommune END,
           CASE WHEN f.veglenkesekvensid IS NULL
               THEN 'veglenkesekvensid=' || l.veglenkesekvensid END,
           CASE WHEN f.startdato IS NULL THEN 'startdato=' || l.startdato END,
           CASE WHEN f.sist_modifisert IS NULL THEN 'sist_modifisert=' || l.sist_modifisert END,
           CASE WHEN f.fartsgrense IS NULL THEN 'fartsgrense=' || l.fartsgrense END), '') AS invalid
FROM {{flat_objects}} AS f JOIN {{leaves}} AS l ON f.record_id = l.record_id
