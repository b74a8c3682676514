SELECT * FROM incidents WHERE year <> 2022
