FROM {{conversions: nvdb_id}} UNION ALL FROM {{conversions: veglenkesekvensid}}
