SELECT * EXCLUDE (page_id, object_no) FROM {{flat_page_objects}}
