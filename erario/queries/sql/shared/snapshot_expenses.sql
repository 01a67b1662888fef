expense_records AS (FROM bronze_despesas),
$typed_expenses,
snapshot_expenses AS (
    FROM typed_expenses QUALIFY posicao = max(posicao) OVER (PARTITION BY $month, dt_carga, $expense_key)
)
