(
    id_deputado IS NULL OR tipo_despesa IS NULL
    OR ano IS DISTINCT FROM ano_referencia OR mes IS DISTINCT FROM mes_referencia
    OR valor_documento IS NULL OR valor_liquido IS NULL OR valor_glosa IS NULL
)
