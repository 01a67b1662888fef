SELECT total_valor_liquido FROM (SELECT $spending FROM despesas)
