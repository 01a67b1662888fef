WITH $lake_members,
expense_records AS (FROM lake_records WHERE ano_referencia IS NOT NULL),
$typed_expenses,
passing AS (
    SELECT $month, $spending, count(DISTINCT id_deputado) AS quantidade_deputados,
        count(*) FILTER (id_deputado NOT IN (SELECT id_deputado FROM lake_members)) AS unmatched_expenses
    FROM (
        FROM typed_expenses
        QUALIFY row_number() OVER (PARTITION BY $month, $expense_key ORDER BY caminho DESC, place DESC) = 1
    )
    GROUP BY ALL
    HAVING NOT bool_or($breaks_a_rule)
),
gold AS (
    FROM passing WHERE (SELECT bool_and(id_deputado IS NOT NULL AND nome_deputado IS NOT NULL) FROM lake_members)
)
SELECT $month, dt_carga,
    CASE
        WHEN refused THEN 'malformed'
        WHEN passing.quantidade_despesas IS NULL THEN 'rejected'
        WHEN gold.quantidade_despesas IS NULL THEN 'blocked'
        ELSE 'published'
    END AS status,
    gold.total_valor_liquido,
    coalesce(gold.quantidade_despesas, 0) AS quantidade_despesas,
    coalesce(gold.quantidade_deputados, 0) AS quantidade_deputados,
    coalesce(gold.unmatched_expenses, 0) AS unmatched_expenses
FROM (SELECT DISTINCT $month, dt_carga, refused FROM newest_files WHERE ano_referencia IS NOT NULL)
LEFT JOIN passing USING ($month)
LEFT JOIN gold USING ($month)
