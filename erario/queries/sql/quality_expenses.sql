WITH months AS (
    SELECT $month FROM despesas
    UNION
    SELECT 2024 + step // 12, 1 + step % 12 FROM range(27) AS steps(step)
),
checks AS (
    SELECT check_name, unnest(checked) AS column_name
    FROM (VALUES
        ('not_empty', ['*']), ('required_columns', ['*']), ('unique_key', ['*']),
        ('not_null', ['id_deputado', 'ano', 'mes', 'tipo_despesa']), ('period', ['ano', 'mes']),
        ('amount_null', ['valor_documento', 'valor_liquido', 'valor_glosa']),
        ('amount_negative', ['valor_documento', 'valor_liquido', 'valor_glosa'])
    ) AS rules(check_name, checked)
),
findings AS (
    SELECT $month, check_name, column_name
    FROM (SELECT $month, COLUMNS(* EXCLUDE ($month))::VARCHAR FROM despesas)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE ($month))))
    JOIN checks USING (column_name)
    WHERE CASE check_name
        WHEN 'period' THEN try_cast(cell AS BIGINT) <> if(column_name = 'ano', $month)
        WHEN 'amount_negative' THEN try_cast(cell AS DOUBLE) < 0
        ELSE cell IS NULL
    END
    UNION ALL
    SELECT $month, 'unique_key', '*' FROM despesas QUALIFY row_number() OVER (PARTITION BY $month, $expense_key) > 1
    UNION ALL
    SELECT $month, 'not_empty', '*' FROM months ANTI JOIN despesas USING ($month)
)
SELECT $month, check_name, column_name, if(check_name = 'amount_negative', 'warning', 'error') AS severity,
    count(findings.check_name) AS violations, violations = 0 AS passed
FROM (FROM months, checks) LEFT JOIN findings USING ($month, check_name, column_name)
GROUP BY $month, check_name, column_name
