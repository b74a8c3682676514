SELECT *, count(*) OVER alike - 1 AS copies_removed
FROM incidents
WINDOW alike AS (PARTITION BY veglenkesekvensid, relativ_posisjon, vegvedlikehold, rand_float, year)
QUALIFY row_number() OVER (alike ORDER BY created_at, id) = 1
