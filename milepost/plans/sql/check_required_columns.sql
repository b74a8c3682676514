SELECT file_id, 'year' AS column_name
FROM incident_files LEFT JOIN {{headers}} USING (file_id)
WHERE list_contains(names, 'year') IS NOT TRUE
