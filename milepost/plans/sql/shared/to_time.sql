-- An ISO 8601 date or time, in UTC.
CASE WHEN regexp_full_match($ARG,
    ' *\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *')
     THEN try_cast(regexp_replace(trim($ARG), '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
          - to_minutes(coalesce(
              try_cast(regexp_extract($ARG, '([+-])\d\d:\d\d *$', 1) || '1' AS INTEGER)
              * (60 * try_cast(regexp_extract($ARG, '[+-](\d\d):\d\d *$', 1) AS INTEGER)
                 + try_cast(regexp_extract($ARG, '[+-]\d\d:(\d\d) *$', 1) AS INTEGER)), 0)) END
