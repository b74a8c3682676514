-- The cells of the report over a relation of labelled pairs, zeros included.
WITH counts AS (SELECT year, label, count(*) AS n FROM $ARG WHERE label IS NOT NULL GROUP BY ALL),
     grid AS (SELECT DISTINCT year, unnest((SELECT list(DISTINCT label) FROM counts)) AS label
         FROM counts)
SELECT year, label AS vegkategori, coalesce(n, 0) AS pair_count
FROM grid LEFT JOIN counts USING (year, label)
