WITH $clean_expenses
SELECT posicao, $month, registro, concat_ws(
    ',',
    CASE WHEN id_deputado IS NULL THEN 'member' END,
    CASE WHEN ano IS DISTINCT FROM ano_referencia OR mes IS DISTINCT FROM mes_referencia THEN 'period' END,
    CASE WHEN tipo_despesa IS NULL THEN 'category' END,
    CASE WHEN valor_documento IS NULL OR valor_liquido IS NULL OR valor_glosa IS NULL THEN 'amount' END
) AS reasons
FROM kept_expenses
WHERE $breaks_a_rule
