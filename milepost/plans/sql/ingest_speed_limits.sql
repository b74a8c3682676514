SELECT * FROM {{ingested}}
