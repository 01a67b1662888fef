WITH $snapshot_expenses,
totals AS (
    SELECT $month, dt_carga, coalesce(sum(valor_liquido), 0) AS total_valor_liquido,
        count(posicao) AS quantidade_despesas
    FROM bronze_cargas LEFT JOIN snapshot_expenses USING ($month, dt_carga)
    WHERE entidade = 'despesas'
    GROUP BY ALL
)
SELECT *,
    quantidade_despesas - lag(quantidade_despesas) OVER loads AS count_change,
    total_valor_liquido - lag(total_valor_liquido) OVER loads AS net_change
FROM totals
WINDOW loads AS (PARTITION BY $month ORDER BY dt_carga)
