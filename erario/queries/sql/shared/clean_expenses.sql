$listed_months,
expense_records AS (FROM bronze_despesas SEMI JOIN listed_months USING ($month, dt_carga)),
$typed_expenses,
kept_expenses AS (FROM typed_expenses QUALIFY posicao = max(posicao) OVER (PARTITION BY $month, $expense_key)),
clean_expenses AS (SELECT * EXCLUDE (posicao, dt_carga, registro), $load_time FROM kept_expenses)
