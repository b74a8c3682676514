SELECT *, null_count > 0
       AND column_name IN ('id', 'created_at', 'updated_at', 'year', 'nvdb_id') AS breaks_not_null
FROM (FROM {{profile: incidents}} UNION ALL FROM {{profile: speed_limits}})
