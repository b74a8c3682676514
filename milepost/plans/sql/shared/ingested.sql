WITH fresh AS MATERIALIZED {{snapshot}}
SELECT * FROM fresh
UNION ALL
SELECT * FROM speed_limits WHERE NOT EXISTS (FROM fresh)
