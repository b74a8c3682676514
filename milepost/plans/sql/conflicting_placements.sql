WITH placements AS MATERIALIZED {{placements}}
SELECT a.link AS veglenkesekvensid, a.nvdb_id AS low_id, b.nvdb_id AS high_id,
       a.fartsgrense AS low_id_limit, b.fartsgrense AS high_id_limit,
       min(greatest(a.low, b.low)) AS overlap_from, max(least(a.high, b.high)) AS overlap_to
FROM placements AS a JOIN placements AS b ON a.link = b.link AND a.nvdb_id < b.nvdb_id
WHERE a.fartsgrense <> b.fartsgrense AND greatest(a.low, b.low) < least(a.high, b.high)
GROUP BY ALL
