-- The text of a record's field by name, null for a null token.
CASE WHEN fields[list_position(names, '$ARG')] NOT IN (
         '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', 'None', '<NA>',
         '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')
     THEN fields[list_position(names, '$ARG')] END
