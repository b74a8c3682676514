SELECT vegkategori, {{label}} AS label, count(*) AS row_count FROM speed_limits GROUP BY vegkategori
