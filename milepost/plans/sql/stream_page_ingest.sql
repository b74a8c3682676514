SELECT * EXCLUDE (fetch_id) FROM {{flat_page_objects}}
WHERE fetch_id IN (SELECT fetch_id FROM api_fetches WHERE object_type = 105)
