-- Each page with its JSON, which is null unless the page is readable.
WITH parsed AS (SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN body END AS valid
         FROM api_pages)
SELECT *, CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS page FROM parsed
