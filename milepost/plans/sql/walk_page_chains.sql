SELECT fetch_id, max(end_reason) AS end_reason, bool_and(is_complete) AS is_complete,
       count(*) FILTER (objects > 0) AS page_count, sum(objects)::BIGINT AS object_count,
       (SELECT count(*) FROM api_pages AS p
           WHERE p.fetch_id = s.fetch_id) - count(page_id) AS unreached_pages
FROM {{steps}} AS s
GROUP BY fetch_id
