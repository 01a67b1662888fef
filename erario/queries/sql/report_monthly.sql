SELECT ano, mes, $spending FROM despesas GROUP BY ALL
