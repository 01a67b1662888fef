SELECT tipo_despesa, $spending, mean(valor_liquido) AS media_valor_liquido FROM despesas GROUP BY ALL
