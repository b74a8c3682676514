WITH texts AS (SELECT file_id, list(line_text ORDER BY line_no) AS lines FROM incident_lines
         GROUP BY file_id)
SELECT file_id,
       first(file_id) OVER (PARTITION BY lines ORDER BY arrived_at, file_id) AS original_file_id,
       file_id <> original_file_id AS is_resent, len(lines) AS line_count
FROM incident_files JOIN texts USING (file_id)
