WITH $snapshot_expenses,
steps AS (
    SELECT $month, dt_carga AS newer, lag(dt_carga) OVER (PARTITION BY $month ORDER BY dt_carga) AS older
    FROM bronze_cargas
    WHERE entidade = 'despesas'
    QUALIFY older IS NOT NULL
),
sides AS (
    SELECT struct_pack($month, dt_carga := newer, $expense_key) AS claim, dt_carga = newer AS is_new,
        struct_pack($expense_attributes) AS content
    FROM snapshot_expenses JOIN steps USING ($month)
    WHERE dt_carga IN (older, newer)
)
SELECT unnest(coalesce(was.claim, now.claim)),
    CASE WHEN was.is_new IS NULL THEN 'added' WHEN now.is_new IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    was.content.valor_liquido AS old_valor_liquido, now.content.valor_liquido AS new_valor_liquido
FROM (FROM sides WHERE NOT is_new) was FULL JOIN (FROM sides WHERE is_new) now ON was.claim IS NOT DISTINCT
    FROM now.claim
WHERE was.content IS DISTINCT FROM now.content
