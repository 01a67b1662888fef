WITH spent AS (
    SELECT id_deputado, 12 * ano_referencia + mes_referencia - 1 AS step, sum(valor_liquido) AS net
    FROM despesas
    WHERE id_deputado IS NOT NULL
    GROUP BY ALL
),
series AS (
    SELECT id_deputado, step // 12 AS ano_referencia, step % 12 + 1 AS mes_referencia,
        coalesce(net, 0) AS total_valor_liquido
    FROM (SELECT id_deputado, unnest(generate_series(min(step), max(step))) AS step FROM spent GROUP BY id_deputado)
    LEFT JOIN spent USING (id_deputado, step)
)
SELECT *,
    total_valor_liquido - lag(total_valor_liquido) OVER months AS net_change,
    mean(total_valor_liquido) OVER (months ROWS 2 PRECEDING) AS moving_average,
    sum(total_valor_liquido) OVER (PARTITION BY id_deputado, ano_referencia ORDER BY mes_referencia) AS year_to_date
FROM series
WINDOW months AS (PARTITION BY id_deputado ORDER BY $month)
