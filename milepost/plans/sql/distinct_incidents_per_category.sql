WITH weighted AS (
    SELECT *, 1 / count(*) OVER (PARTITION BY id, year) AS weight FROM {{pairs}}
    WHERE label IS NOT NULL)
SELECT year, label AS vegkategori, count(*) AS pair_count, count(DISTINCT id) AS incident_count,
       sum(weight) AS apportioned_count
FROM weighted
GROUP BY year, label
