-- What the full fetches read, each id from its lowest fetch only.
WITH chosen AS (
    SELECT * FROM {{fetched}} WHERE is_full
    QUALIFY nvdb_id IS NULL OR fetch_id = min(fetch_id) OVER (PARTITION BY nvdb_id))
SELECT * FROM {{flat_columns: chosen}}
