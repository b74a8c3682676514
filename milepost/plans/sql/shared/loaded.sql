-- The accepted records of the files that were announced.
SELECT * FROM {{accepted: $ARG}} SEMI JOIN incident_files USING (file_id)
