WITH changes AS MATERIALIZED (
    SELECT * FROM {{fetched}}
    WHERE is_change AND is_complete AND nvdb_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY nvdb_id ORDER BY started_at DESC, fetch_id DESC, page_no DESC,
        object_no DESC) = 1)
SELECT * FROM speed_limits ANTI JOIN changes USING (nvdb_id)
UNION ALL
SELECT * FROM {{flat_columns: changes}}
