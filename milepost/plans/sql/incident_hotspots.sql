WITH stretches AS (
    SELECT veglenkesekvensid, count(*) OVER (PARTITION BY veglenkesekvensid) AS link_incidents,
           relativ_posisjon AS hotspot_from, max(relativ_posisjon) OVER ahead AS hotspot_to,
           count(*) OVER ahead AS hotspot_incidents
    FROM incidents
    WHERE veglenkesekvensid IS NOT NULL AND relativ_posisjon BETWEEN 0 AND 1
    WINDOW ahead AS (
        PARTITION BY veglenkesekvensid
            ORDER BY relativ_posisjon RANGE BETWEEN CURRENT ROW AND 0.025::DOUBLE FOLLOWING))
SELECT * FROM stretches
WHERE link_incidents >= 20
QUALIFY row_number()
    OVER (PARTITION BY veglenkesekvensid ORDER BY hotspot_incidents DESC, hotspot_from) = 1
