WITH counties AS (SELECT record_id, unnest(lokasjon.fylker) AS county FROM road_objects)
SELECT * FROM {{flat_objects}}
WHERE record_id IN (SELECT record_id FROM counties WHERE {{to_integer: county}} = 61)
