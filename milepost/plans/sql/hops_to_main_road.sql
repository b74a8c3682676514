WITH RECURSIVE placements AS MATERIALIZED {{all_placements}},
     adjacent AS MATERIALIZED (
         SELECT DISTINCT a.link AS one, b.link AS other
         FROM placements AS a JOIN placements AS b USING (nvdb_id)),
     nearest(link, hops, main_link) USING KEY (link) AS (
         SELECT DISTINCT link, 0, link FROM placements
         WHERE vegkategori IN ('E', 'R', 'Europaveg', 'Riksveg')
         UNION ALL
         SELECT other, min(hops) + 1, min(main_link) FROM nearest JOIN adjacent ON link = one
         WHERE other NOT IN (SELECT link FROM recurring.nearest)
         GROUP BY other)
SELECT link AS veglenkesekvensid, hops, main_link,
       (SELECT count(*) FROM incidents AS i WHERE i.veglenkesekvensid = link) AS incident_count
FROM (SELECT DISTINCT link FROM placements) LEFT JOIN nearest USING (link)
