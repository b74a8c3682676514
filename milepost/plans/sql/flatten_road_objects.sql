SELECT * FROM {{flat_objects}}
