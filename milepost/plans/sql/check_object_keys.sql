WITH ids AS (
    SELECT nvdb_id, 'batch' AS side FROM {{flat_objects}} UNION ALL SELECT nvdb_id, 'table'
    FROM speed_limits)
SELECT nvdb_id, count(*) FILTER (side = 'batch') AS batch_rows,
       count(*) FILTER (side = 'table') AS stored_rows,
       CASE WHEN nvdb_id IS NULL THEN 'null_key' WHEN count(DISTINCT side) = 2 THEN 'already_stored'
            ELSE 'repeated_in_' || min(side) END AS finding
FROM ids
GROUP BY nvdb_id
HAVING nvdb_id IS NULL OR count(*) > 1
