SELECT nvdb_id, veglenkesekvensid, label AS vegkategori, fartsgrense, relativ_posisjon,
       vegvedlikehold, year
FROM {{pairs}}
