SELECT veglenkesekvensid, year FROM incidents
UNION ALL
SELECT veglenkesekvensid, year FROM {{loaded: 2026}}
