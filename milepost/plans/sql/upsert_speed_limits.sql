WITH winners AS MATERIALIZED (
    SELECT * EXCLUDE (record_id) FROM {{current_objects}} AS c
    WHERE NOT EXISTS (
        FROM speed_limits AS s
        WHERE s.nvdb_id = c.nvdb_id
            AND (c.sist_modifisert IS NULL OR s.sist_modifisert >= c.sist_modifisert)))
SELECT *, 'kept' AS outcome FROM speed_limits ANTI JOIN winners USING (nvdb_id)
UNION ALL SELECT *, 'updated' FROM winners SEMI JOIN speed_limits USING (nvdb_id)
UNION ALL SELECT *, 'inserted' FROM winners ANTI JOIN speed_limits USING (nvdb_id)
