-- The newest version of each object.
SELECT * FROM {{flat_objects}}
WHERE nvdb_id IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY nvdb_id ORDER BY sist_modifisert DESC NULLS LAST, record_id DESC) = 1
