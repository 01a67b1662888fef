WITH $clean_expenses,
$clean_members,
$snapshot_sizes,
counted AS (
    SELECT entidade, $month, dt_carga, records AS rows_read,
        if(
            entidade = 'deputados',
            (SELECT count(*) FROM clean_members),
            (SELECT count(*) FROM clean_expenses e WHERE e.ano_referencia = s.ano_referencia
                AND e.mes_referencia = s.mes_referencia)
        ) AS rows_loaded
    FROM snapshot_sizes s
    WHERE entidade IN ('deputados', 'despesas')
    QUALIFY dt_carga = max(dt_carga) OVER (PARTITION BY entidade, $month)
)
SELECT *, rows_read - rows_loaded AS rows_dropped FROM counted
