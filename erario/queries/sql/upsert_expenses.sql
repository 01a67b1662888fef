WITH $clean_expenses,
both_sides AS (SELECT *, false AS is_new FROM despesas UNION ALL BY NAME SELECT *, true AS is_new FROM clean_expenses)
SELECT * EXCLUDE (is_new),
    CASE WHEN NOT is_new THEN 'kept' WHEN count(*) OVER same_key > 1 THEN 'updated' ELSE 'inserted' END AS action
FROM both_sides
WINDOW same_key AS (PARTITION BY $month, $expense_key)
QUALIFY is_new = bool_or(is_new) OVER same_key
