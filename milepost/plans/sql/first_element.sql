SELECT record_id, vegkategori, fylke, kommune FROM {{flat_objects}}
