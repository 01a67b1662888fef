SELECT $month, $expense_key,
    count(*) - 1 AS surplus_rows, count(DISTINCT row($expense_attributes)) AS versions, max(data_carga) AS last_loaded
FROM despesas
GROUP BY ALL
HAVING count(*) > 1
