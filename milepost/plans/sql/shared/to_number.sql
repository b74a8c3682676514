-- A decimal numeral below 1e20 in size.
CASE WHEN regexp_full_match($ARG, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
      AND abs(try_cast(trim($ARG) AS DOUBLE)) < 1e20
     THEN try_cast(trim($ARG) AS DOUBLE) END
