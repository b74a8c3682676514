SELECT fetch_id, page_no, object_no, nvdb_id FROM {{fetched}}
