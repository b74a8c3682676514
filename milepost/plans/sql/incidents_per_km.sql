WITH lines AS (
    SELECT DISTINCT *, list_transform(
        string_split(regexp_extract(geometri_wkt, '^LINESTRING(?: Z)? *\(([-+0-9.eE, ]+)\) *$', 1),
            ','),
        lambda point: try_cast(regexp_split_to_array(trim(point), ' +') AS DOUBLE[])) AS points
    FROM speed_limits
    WHERE vegkategori IS NOT NULL AND veglenkesekvensid IS NOT NULL
), roads AS (
    SELECT vegkategori, veglenkesekvensid, list_sum(list_transform(range(1, len(points)), lambda i:
        sqrt((points[i + 1][1] - points[i][1]) ** 2 + (points[i + 1][2] - points[i][2]) ** 2)))
            AS metres
    FROM lines
), shares AS (
    SELECT *, metres / sum(metres) OVER (PARTITION BY veglenkesekvensid) AS share FROM roads
    WHERE metres > 0
), counts AS (SELECT veglenkesekvensid, count(*) AS n FROM incidents GROUP BY ALL)
SELECT vegkategori, sum(metres) / 1000 AS road_km, sum(share * coalesce(n, 0)) AS apportioned_count,
       apportioned_count / road_km AS incidents_per_km
FROM shares LEFT JOIN counts USING (veglenkesekvensid)
GROUP BY vegkategori
