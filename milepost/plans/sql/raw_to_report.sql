WITH pairs AS (SELECT year, {{label}} AS label
         FROM {{snapshot}} JOIN {{loaded: 2026}} USING (veglenkesekvensid))
SELECT * FROM {{cells: pairs}}
