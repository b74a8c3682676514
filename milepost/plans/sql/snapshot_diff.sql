WITH full_rows AS (SELECT * FROM {{fetched}} WHERE is_full),
     fresh AS MATERIALIZED {{flat_columns: full_rows}},
     differing AS ((FROM fresh EXCEPT FROM speed_limits)
         UNION (FROM speed_limits EXCEPT FROM fresh)),
     stored AS (SELECT nvdb_id, count(*) AS s FROM speed_limits GROUP BY ALL),
     fetched AS (SELECT nvdb_id, count(*) AS f FROM fresh GROUP BY ALL)
SELECT nvdb_id,
       CASE WHEN s IS NULL THEN 'added' WHEN f IS NULL THEN 'removed'
            WHEN nvdb_id IN (SELECT nvdb_id FROM differing) THEN 'changed'
            ELSE 'unchanged' END AS change_kind,
       coalesce(s, 0) AS stored_rows, coalesce(f, 0) AS fetched_rows
FROM stored FULL JOIN fetched USING (nvdb_id)
WHERE nvdb_id IS NOT NULL
