WITH entries AS (
    SELECT record_id, unnest(egenskaper) AS p, generate_subscripts(egenskaper, 1) AS place
    FROM road_objects)
SELECT record_id, lower(p.navn) AS property_name, first(p.verdi ORDER BY place) AS property_value,
       count(*)::INTEGER AS occurrences
FROM entries
WHERE p.navn IS NOT NULL
GROUP BY record_id, property_name
