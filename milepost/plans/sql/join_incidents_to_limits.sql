SELECT nvdb_id, veglenkesekvensid, vegkategori, fartsgrense, relativ_posisjon, vegvedlikehold, year
FROM {{pairs}}
