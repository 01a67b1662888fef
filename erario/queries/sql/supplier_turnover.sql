WITH active AS (
    SELECT DISTINCT $month, 12 * ano_referencia + mes_referencia AS step, cnpj_cpf_fornecedor AS supplier
    FROM despesas
    WHERE cnpj_cpf_fornecedor <> ''
),
judged AS (
    SELECT *,
        NOT EXISTS (FROM active e WHERE e.supplier = a.supplier AND e.step < a.step) AS is_new,
        EXISTS (FROM active e WHERE e.supplier = a.supplier AND e.step = a.step - 1) AS is_retained,
        (SELECT count(*) FROM active e WHERE e.step = a.step - 1) AS active_before
    FROM active a
)
SELECT $month, count(*) AS active_suppliers,
    count(*) FILTER (is_new) AS new_suppliers,
    count(*) FILTER (is_retained) AS retained_suppliers,
    count(*) FILTER (NOT is_new AND NOT is_retained) AS returning_suppliers,
    max(active_before) - count(*) FILTER (is_retained) AS lost_suppliers
FROM judged
GROUP BY ALL
