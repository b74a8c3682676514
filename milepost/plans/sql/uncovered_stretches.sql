WITH placements AS MATERIALIZED {{placements}},
     covers AS (SELECT * FROM placements WHERE low < high AND fartsgrense IS NOT NULL),
     ends AS (SELECT link, 0::DOUBLE AS gap_from FROM placements UNION SELECT link, high FROM covers
         WHERE high < 1),
     gaps AS (
         SELECT link, gap_from,
                coalesce((SELECT min(low) FROM covers AS c
                    WHERE c.link = e.link AND low > gap_from), 1) AS gap_to
         FROM ends AS e
         WHERE NOT EXISTS (FROM covers AS c
             WHERE c.link = e.link AND low <= gap_from AND gap_from < high))
SELECT link AS veglenkesekvensid, gap_from, gap_to, count(id) AS incident_count
FROM gaps LEFT JOIN incidents AS i
     ON link = i.veglenkesekvensid AND gap_from < relativ_posisjon AND relativ_posisjon < gap_to
GROUP BY link, gap_from, gap_to
