SELECT ano, mes, $spending, $spending_members FROM despesas GROUP BY ALL
