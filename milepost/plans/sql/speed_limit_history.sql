WITH versions AS (
    SELECT nvdb_id, sist_modifisert, first(fartsgrense ORDER BY record_id DESC) AS fartsgrense
    FROM {{flat_objects}} WHERE nvdb_id IS NOT NULL AND sist_modifisert IS NOT NULL
    GROUP BY nvdb_id, sist_modifisert
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY nvdb_id ORDER BY sist_modifisert)
              - row_number() OVER (PARTITION BY nvdb_id, fartsgrense
                  ORDER BY sist_modifisert) AS run
    FROM versions)
SELECT nvdb_id, min(sist_modifisert) AS valid_from,
       lead(valid_from) OVER (PARTITION BY nvdb_id ORDER BY valid_from) AS valid_to,
       fartsgrense, count(*) AS version_count
FROM runs
GROUP BY nvdb_id, fartsgrense, run
