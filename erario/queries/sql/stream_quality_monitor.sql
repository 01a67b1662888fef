WITH expense_records AS (FROM bronze_despesas),
$typed_expenses
SELECT $month, dt_carga, count(*) AS records,
    count(*) FILTER (id_deputado IS NULL OR ano IS NULL OR mes IS NULL OR tipo_despesa IS NULL) AS null_critical,
    count(*) FILTER (ano <> ano_referencia OR mes <> mes_referencia) AS wrong_period,
    count(*) FILTER (valor_documento IS NULL OR valor_liquido IS NULL OR valor_glosa IS NULL) AS null_amount,
    count(*) FILTER (valor_documento < 0 OR valor_liquido < 0 OR valor_glosa < 0) AS negative_amount,
    null_critical + wrong_period + null_amount > 0 AS alert
FROM typed_expenses
GROUP BY $month, dt_carga
