WITH sizes AS (
    SELECT file_id, count(*) FILTER (line_no > 1 AND line_text <> '') AS records FROM incident_lines
    GROUP BY ALL
), loaded AS (SELECT file_id, count(*) AS loaded FROM {{loaded: 2026}} GROUP BY ALL)
SELECT file_id,
       CASE WHEN records IS NULL THEN 'missing' WHEN good_header IS NOT TRUE THEN 'bad_header'
            WHEN coalesce(loaded, 0) < records THEN 'bad_rows' ELSE 'loaded' END AS outcome,
       coalesce(records, 0) AS records_read, coalesce(loaded, 0) AS rows_loaded,
       (SELECT count(*) FROM speed_limits) AS speed_limit_rows
FROM incident_files LEFT JOIN sizes USING (file_id) LEFT JOIN {{headers}} USING (file_id)
LEFT JOIN loaded USING (file_id)
