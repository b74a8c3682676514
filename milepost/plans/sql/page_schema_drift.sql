WITH objects AS (SELECT * FROM {{page_objects}} JOIN api_fetches USING (fetch_id)),
     own AS (
         SELECT object_type, page_id, object_no, e.key AS key_path, e.value, e.type
         FROM objects, json_each(CASE WHEN json_type(o) = 'OBJECT' THEN o END) AS e),
     paths AS (
         SELECT object_type, page_id, object_no, key_path, type FROM own
         UNION ALL
         SELECT object_type, page_id, object_no, key_path || '.' || e.key, e.type
         FROM own, json_each(CASE WHEN own.type = 'OBJECT' THEN own.value END) AS e)
SELECT object_type, key_path,
       count(DISTINCT (page_id, object_no)) AS object_count,
       count(DISTINCT (page_id, object_no)) FILTER (type = 'NULL') AS null_count,
       (SELECT count(*) FROM objects
           WHERE objects.object_type = paths.object_type) - object_count AS absent_count
FROM paths
GROUP BY object_type, key_path
