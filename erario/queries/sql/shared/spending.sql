sum(valor_liquido) AS total_valor_liquido, count(*) AS quantidade_despesas
