SELECT ano, mes, CASE WHEN ano BETWEEN 1 AND 9999 THEN try(make_date(ano, mes, 1)) END AS data_referencia,
    $spending, $spending_members
FROM despesas
GROUP BY ALL
