SELECT tipo_despesa, $spending FROM despesas GROUP BY ALL
