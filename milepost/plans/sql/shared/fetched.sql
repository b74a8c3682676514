-- The flat objects that each fetch reads, with the fetch's settings.
SELECT o.*, page_no, is_complete, started_at,
       object_type = 105 AND coalesce(endret_etter, '') = '' AS is_full,
       object_type = 105 AND coalesce(endret_etter, '') <> '' AS is_change
FROM {{flat_page_objects}} AS o JOIN {{steps}} USING (fetch_id, page_id)
JOIN api_fetches USING (fetch_id)
