WITH $listed_months,
known AS (
    FROM (SELECT $month, count(*) AS stored_rows, $last_load_day AS stored_on FROM despesas GROUP BY ALL)
    FULL JOIN listed_months USING ($month)
),
calendar AS (
    SELECT year(first_day) AS ano_referencia, month(first_day) AS mes_referencia
    FROM (
        SELECT unnest(generate_series(min(make_date($month, 1)), max(make_date($month, 1)), INTERVAL 1 MONTH))
            AS first_day
        FROM known
    )
)
SELECT $month, coalesce(stored_rows, 0) AS stored_rows, stored_on, dt_carga AS latest_snapshot,
    CASE
        WHEN stored_on IS NULL THEN if(dt_carga IS NULL, 'missing', 'not_loaded')
        WHEN dt_carga > stored_on THEN 'stale'
        ELSE 'current'
    END AS status
FROM calendar LEFT JOIN known USING ($month)
