SELECT * EXCLUDE (record_id), record_id FROM {{current_objects}}
