WITH classed AS (
    SELECT $month,
        CASE
            WHEN data_documento IS NULL THEN 'undated'
            WHEN data_documento > make_timestamp(epoch_us(data_carga))::DATE THEN 'after_load'
            WHEN data_documento > last_day(make_date($month, 1)) THEN 'after_month'
            WHEN data_documento >= make_date($month, 1) THEN 'in_month'
            WHEN data_documento >= make_date($month, 1) - INTERVAL 3 MONTH THEN 'recent'
            ELSE 'old'
        END AS timing
    FROM despesas
)
PIVOT classed ON timing IN ('undated', 'after_load', 'after_month', 'in_month', 'recent', 'old') USING count(*)
