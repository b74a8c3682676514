-- A whole number that fits 64 bits.
CASE WHEN {{to_number: $ARG}} IS NOT NULL AND try_cast(trim($ARG) AS DECIMAL(38, 18)) % 1 = 0
     THEN try_cast(try_cast(trim($ARG) AS DECIMAL(38, 18)) AS BIGINT) END
