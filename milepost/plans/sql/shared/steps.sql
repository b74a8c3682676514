-- Each step of each fetch along its links.
WITH RECURSIVE answers AS (
    SELECT fetch_id, href, page_id,
           coalesce(json_array_length(page, '$.objekter'), 0)::BIGINT AS objects,
           nullif(page ->> '$.metadata.neste.href', '') AS next_href,
           CASE WHEN status IS DISTINCT FROM 200 THEN 'request_error'
                WHEN page IS NULL THEN 'bad_json'
                WHEN objects = 0 THEN 'empty_page'
                WHEN next_href IS NULL THEN 'last_page' END AS stop
    FROM {{pages}}
    QUALIFY row_number() OVER (PARTITION BY fetch_id, href ORDER BY page_id) = 1
), walk AS (
    SELECT fetch_id, 0 AS page_no, NULL::BIGINT AS page_id, 0::BIGINT AS objects,
           NULL::VARCHAR AS next_href, NULL::VARCHAR AS end_reason, []::BIGINT[] AS seen
    FROM api_fetches
    UNION ALL
    SELECT w.fetch_id, w.page_no + 1,
           CASE WHEN NOT list_contains(w.seen, a.page_id) THEN a.page_id END,
           CASE WHEN NOT list_contains(w.seen, a.page_id) THEN a.objects ELSE 0 END,
           a.next_href,
           CASE WHEN a.page_id IS NULL THEN 'absent_page'
                WHEN list_contains(w.seen, a.page_id) THEN 'loop'
                ELSE a.stop END,
           list_append(w.seen, a.page_id)
    FROM walk AS w
    LEFT JOIN answers AS a ON a.fetch_id = w.fetch_id AND a.href IS NOT DISTINCT FROM w.next_href
    WHERE w.end_reason IS NULL)
SELECT fetch_id, page_no, page_id, objects, end_reason,
       bool_or(end_reason IN ('empty_page', 'last_page'))
           OVER (PARTITION BY fetch_id) AS is_complete
FROM walk WHERE page_no > 0
