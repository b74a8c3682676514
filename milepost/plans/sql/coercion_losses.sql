WITH given AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM {{leaves}}) ON COLUMNS(*)
         INTO NAME column_name VALUE given),
     valid AS (UNPIVOT (SELECT count(COLUMNS(*)) FROM {{flat_objects}}) ON COLUMNS(*)
         INTO NAME column_name VALUE valid)
SELECT column_name, (SELECT count(*) FROM road_objects) - given AS missing_count,
       given - valid AS invalid_count, valid AS valid_count
FROM given JOIN valid USING (column_name)
WHERE column_name NOT IN ('record_id', 'vegkategori', 'geometri_wkt')
