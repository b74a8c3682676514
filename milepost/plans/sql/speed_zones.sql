WITH RECURSIVE placements AS MATERIALIZED {{placements}},
     neighbours AS MATERIALIZED (
         SELECT DISTINCT a.nvdb_id AS one, b.nvdb_id AS other
         FROM placements AS a JOIN placements AS b USING (link, fartsgrense)
         WHERE a.low <= b.high AND b.low <= a.high),
     reach AS (
         SELECT nvdb_id, fartsgrense, nvdb_id AS member FROM {{current_objects}}
         WHERE fartsgrense IS NOT NULL
         UNION
         SELECT nvdb_id, fartsgrense, other FROM reach JOIN neighbours ON member = one)
SELECT nvdb_id, fartsgrense, min(member) AS zone_id, count(*) AS zone_size FROM reach GROUP BY ALL
