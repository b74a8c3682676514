-- Every placement of a current object that has a valid link.
WITH listed AS (SELECT record_id, unnest(lokasjon.stedfestinger) AS p FROM road_objects)
SELECT c.*,
       {{to_integer: p.veglenkesekvensid}} AS link,
       {{to_number: p.startposisjon}} AS low,
       {{to_number: p.sluttposisjon}} AS high
FROM {{current_objects}} AS c JOIN listed USING (record_id)
WHERE link IS NOT NULL
