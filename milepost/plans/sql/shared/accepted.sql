-- The records of the wholly valid files, when the years from 2022 to the given one are open.
SELECT file_id, line_no, veglenkesekvensid, relativ_posisjon, vegvedlikehold, rand_float, year
FROM {{records}}
WHERE good_header
QUALIFY bool_and(
    NOT malformed AND coalesce(year BETWEEN 2022 AND $ARG, false)
    AND (raw_link IS NULL) = (veglenkesekvensid IS NULL)
    AND (raw_position IS NULL) = (relativ_posisjon IS NULL)
    AND (raw_random IS NULL) = (rand_float IS NULL)) OVER (PARTITION BY file_id)
