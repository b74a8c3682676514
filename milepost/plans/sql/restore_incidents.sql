WITH written AS (SELECT *, [vegvedlikehold] AS fields, ['vegvedlikehold'] AS names FROM incidents)
SELECT * EXCLUDE (fields, names) REPLACE (
    nullif(relativ_posisjon, 'NaN') AS relativ_posisjon,
    {{csv_value: vegvedlikehold}} AS vegvedlikehold,
    nullif(rand_float, 'NaN') AS rand_float)
FROM written
