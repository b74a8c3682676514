WITH settings AS (
    SELECT * EXCLUDE (started_at, base_url) REPLACE (coalesce(inkluder, 'alle') AS inkluder)
    FROM api_fetches)
SELECT * FROM (
    UNPIVOT settings ON COLUMNS(* EXCLUDE (fetch_id, object_type))
        INTO NAME option_name VALUE option_value)
WHERE option_value <> ''
