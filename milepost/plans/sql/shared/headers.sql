-- The names on each file's first line.
WITH firsts AS (
    SELECT file_id, regexp_replace(line_text, '^\x{FEFF}', '') AS header
    FROM incident_lines WHERE line_no = 1)
SELECT file_id, {{csv_fields: header}} AS names,
       list_contains(names, 'year') AND list_unique(names) = len(names) AND list_has_all(
           ['veglenkesekvensid', 'relativ_posisjon', 'vegvedlikehold', 'rand_float', 'year'], names
       ) AS good_header
FROM firsts WHERE header <> ''
