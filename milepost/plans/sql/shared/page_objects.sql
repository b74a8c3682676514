-- Each object of each readable page, as JSON.
WITH lists AS (SELECT page_id, fetch_id, json_extract(page, '$.objekter[*]') AS objects
         FROM {{pages}})
SELECT page_id, fetch_id, generate_subscripts(objects, 1)::INTEGER AS object_no,
       unnest(objects) AS o
FROM lists
