SELECT record_id, veglenkesekvensid FROM {{flat_objects}}
