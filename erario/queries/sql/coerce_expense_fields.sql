WITH expense_records AS (FROM bronze_despesas),
$typed_expenses
SELECT * EXCLUDE (registro) FROM typed_expenses
