-- The records of each file that has a header, as text and typed.
WITH split AS (
    SELECT *, {{csv_fields: line_text}} AS fields
    FROM incident_lines JOIN {{headers}} USING (file_id)
    WHERE line_no > 1 AND line_text <> ''
), bound AS (
    SELECT file_id, line_no, line_text, names, good_header,
           len(fields) > len(names)
           OR NOT regexp_full_match(',' || line_text,
               '(,("([^"]|"")*")?([^",][^,]*)?)+') AS malformed,
           {{csv_value: veglenkesekvensid}} AS raw_link,
           {{csv_value: relativ_posisjon}} AS raw_position,
           {{csv_value: vegvedlikehold}} AS vegvedlikehold,
           {{csv_value: rand_float}} AS raw_random,
           {{csv_value: year}} AS raw_year
    FROM split)
SELECT *,
       {{to_integer: raw_link}} AS veglenkesekvensid,
       {{to_number: raw_position}} AS relativ_posisjon,
       {{to_number: raw_random}} AS rand_float,
       try_cast({{to_integer: raw_year}} AS INTEGER) AS year
FROM bound
