WITH dated AS (SELECT *, 12 * ano_referencia + mes_referencia AS step, max(step) OVER () AS last_step FROM despesas),
history AS (FROM dated WHERE step < last_step),
points AS (
    SELECT tipo_despesa, step, grid.last_step, coalesce(sum(valor_liquido), 0) AS net
    FROM (
        FROM (SELECT DISTINCT step, last_step FROM history), (SELECT tipo_despesa FROM history EXCEPT SELECT NULL)
    ) grid
    LEFT JOIN history USING (tipo_despesa, step)
    GROUP BY ALL
)
SELECT tipo_despesa, (last_step + ahead - 1) // 12 AS ano_referencia,
    (last_step + ahead - 1) % 12 + 1 AS mes_referencia,
    regr_intercept(net, step - last_step - ahead) AS forecast, regr_slope(net, step) AS monthly_trend
FROM points, range(1, 4) AS horizon(ahead)
GROUP BY ALL
HAVING count(*) > 1
