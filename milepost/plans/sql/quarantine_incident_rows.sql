WITH examined AS MATERIALIZED (SELECT * FROM {{records}} WHERE good_header),
     fields AS (
         SELECT file_id, line_no, year,
                unnest(['veglenkesekvensid', 'relativ_posisjon', 'rand_float', 'year']) AS name,
                unnest([raw_link, raw_position, raw_random, raw_year]) AS raw_value,
                unnest([veglenkesekvensid, relativ_posisjon, rand_float, year]) AS typed
         FROM examined
         WHERE NOT malformed)
SELECT file_id, line_no, name AS column_name,
       CASE WHEN raw_value IS NOT NULL AND typed IS NULL THEN 'invalid_value'
            WHEN name = 'year' AND year IS NULL THEN 'missing_year'
            WHEN name = 'year' AND year NOT BETWEEN 2022 AND 2026 THEN 'closed_year' END AS reason,
       raw_value
FROM fields
WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, line_no, '*', 'malformed', line_text FROM examined WHERE malformed
