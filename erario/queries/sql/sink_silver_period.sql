WITH $clean_expenses,
stored AS (FROM despesas ANTI JOIN listed_months USING ($month) UNION ALL BY NAME FROM clean_expenses)
SELECT $month, dt_carga IS NOT NULL AS replaced, total_valor_liquido,
    coalesce(quantidade_despesas, 0) AS quantidade_despesas
FROM (SELECT $month, $spending FROM stored GROUP BY ALL) FULL JOIN listed_months USING ($month)
