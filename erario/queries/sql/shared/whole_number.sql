lambda t: CASE
    WHEN $is_numeral AND try_cast(trim(t) AS DECIMAL(38, 18)) % 1 = 0
    THEN try_cast(try_cast(trim(t) AS DECIMAL(38, 18)) AS BIGINT)
END
