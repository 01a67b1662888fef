WITH monthly AS (
    SELECT ano_referencia, tipo_despesa, printf('mes_%02d', mes_referencia) AS heading, valor_liquido,
        sum(valor_liquido) OVER (PARTITION BY ano_referencia, tipo_despesa) AS total_valor_liquido
    FROM despesas
)
PIVOT monthly
ON heading IN (mes_01, mes_02, mes_03, mes_04, mes_05, mes_06, mes_07, mes_08, mes_09, mes_10, mes_11, mes_12)
USING sum(valor_liquido)
