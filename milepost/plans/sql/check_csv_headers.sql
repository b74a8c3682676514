WITH expected AS (
    SELECT unnest(['veglenkesekvensid', 'relativ_posisjon', 'vegvedlikehold', 'rand_float', 'year'])
           AS name
), mentions AS (
    SELECT file_id, unnest(names) AS column_name, generate_subscripts(names, 1) AS place
    FROM incident_files JOIN {{headers}} USING (file_id)
    UNION ALL
    SELECT file_id, unnest((SELECT list(name) FROM expected)), NULL FROM incident_files)
SELECT file_id, column_name, min(place)::INTEGER AS column_no,
       CASE WHEN count(place) = 0 AND column_name = 'year' THEN 'absent_required'
            WHEN count(place) = 0 THEN 'absent'
            WHEN column_name NOT IN (FROM expected) THEN 'unknown'
            WHEN count(place) > 1 THEN 'repeated' ELSE 'ok' END AS finding
FROM mentions
GROUP BY file_id, column_name
