SELECT * FROM {{flat_objects}} WHERE sist_modifisert > TIMESTAMP '2025-07-01'
