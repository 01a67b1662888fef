WITH $archived,
dated AS (
    SELECT caminho, malformed, try_cast(y AS BIGINT) AS ano_referencia, try_cast(m AS BIGINT) AS mes_referencia, d
    FROM (
        SELECT *, unnest(regexp_extract(caminho, 'ano=([0-9]{4})/mes=([0-9]{2})/dt_carga=([0-9-]{10})/',
            ['y', 'm', 'd']))
        FROM files
    )
),
newest AS (FROM dated WHERE d <> '' QUALIFY d = max(d) OVER (PARTITION BY $month)),
accepted AS (SELECT caminho, $month FROM newest QUALIFY NOT bool_or(malformed) OVER (PARTITION BY $month))
SELECT * EXCLUDE (caminho, record_position, registro), $load_time
FROM typed_expenses JOIN accepted USING (caminho)
QUALIFY row_number() OVER (PARTITION BY $month, $expense_key ORDER BY caminho DESC, record_position DESC) = 1
