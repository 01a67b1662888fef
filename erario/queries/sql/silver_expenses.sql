WITH $clean_expenses
FROM clean_expenses
