SELECT year, label AS vegkategori,
       count(*) FILTER (created_at < TIMESTAMP '2026-01-01') AS pairs_before,
       count(*) FILTER (created_at >= TIMESTAMP '2026-01-01') AS pairs_added,
       count(*) AS pair_count
FROM {{pairs}}
WHERE label IS NOT NULL
GROUP BY year, label
