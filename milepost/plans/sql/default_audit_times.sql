SELECT file_id, line_no, TIMESTAMP '2027-01-01' AS created_at, TIMESTAMP '2027-01-01' AS updated_at
FROM {{records}} SEMI JOIN incident_files USING (file_id)
WHERE good_header
