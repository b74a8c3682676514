SELECT year, label AS vegkategori, count(*) AS pair_count FROM {{pairs}} WHERE label IS NOT NULL
GROUP BY year, label
