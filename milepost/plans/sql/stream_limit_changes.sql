WITH versions AS (
    SELECT nvdb_id, sist_modifisert AS changed_at, arg_max(fartsgrense, record_id) AS new_limit
    FROM {{flat_objects}}
    WHERE nvdb_id IS NOT NULL AND sist_modifisert IS NOT NULL AND fartsgrense IS NOT NULL
    GROUP BY ALL)
SELECT nvdb_id, changed_at,
       lag(new_limit) OVER (PARTITION BY nvdb_id ORDER BY changed_at) AS old_limit, new_limit,
       CASE WHEN new_limit > old_limit THEN 'raised' ELSE 'lowered' END AS direction
FROM versions
QUALIFY new_limit <> old_limit
