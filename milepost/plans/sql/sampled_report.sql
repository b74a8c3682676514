WITH drawn AS (
    SELECT year, label, id, count(*) AS n FROM {{pairs}}
    WHERE label IS NOT NULL AND rand_float >= 0 AND rand_float < 0.1 GROUP BY ALL)
SELECT year, label AS vegkategori, sum(n)::BIGINT AS sample_pairs,
       10 * sample_pairs AS estimated_pairs,
       sqrt(90 * sum(n * n)) AS standard_error
FROM drawn
GROUP BY year, label
