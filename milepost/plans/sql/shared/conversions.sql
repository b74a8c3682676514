-- Each distinct text of a flat column with what it becomes.
SELECT '$ARG' AS column_name, l.$ARG AS raw_text, count(*) AS row_count, f.$ARG AS typed_value
FROM {{leaves}} AS l JOIN {{flat_objects}} AS f USING (record_id)
WHERE raw_text IS NOT NULL
GROUP BY ALL
