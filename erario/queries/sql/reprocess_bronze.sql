WITH $clean_expenses,
$clean_members,
passing AS (
    SELECT $month, 'replaced' AS status
    FROM clean_expenses
    WHERE (SELECT bool_and(id_deputado IS NOT NULL AND nome_deputado IS NOT NULL) FROM clean_members)
    GROUP BY ALL
    HAVING NOT bool_or($breaks_a_rule)
),
fact AS (
    FROM despesas ANTI JOIN passing USING ($month)
    UNION ALL BY NAME
    FROM clean_expenses SEMI JOIN passing USING ($month)
)
SELECT $month, coalesce(status, if(dt_carga IS NULL, 'untouched', 'rejected')) AS status,
    total_valor_liquido, coalesce(quantidade_despesas, 0) AS quantidade_despesas
FROM (FROM (SELECT $month, $spending FROM fact GROUP BY ALL) FULL JOIN listed_months USING ($month))
LEFT JOIN passing USING ($month)
