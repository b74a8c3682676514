-- Rows, nulls and distinct values in each column of a table.
WITH filled AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM $ARG) ON COLUMNS(*)
         INTO NAME column_name VALUE filled),
     kinds AS (UNPIVOT (SELECT count(DISTINCT COLUMNS(*)) FROM $ARG) ON COLUMNS(*)
         INTO NAME column_name VALUE kinds),
     total AS (SELECT count(*) AS n FROM $ARG)
SELECT '$ARG' AS table_name, column_name, (FROM total) AS row_count,
       (FROM total) - filled AS null_count, kinds AS distinct_count
FROM filled JOIN kinds USING (column_name)
