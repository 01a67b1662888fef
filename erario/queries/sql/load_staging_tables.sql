WITH sizes AS (
    SELECT (SELECT count(*) FROM deputados) AS members,
        count(*) FILTER (mes_referencia = 1) AS january,
        count(*) FILTER (mes_referencia = 3) AS march,
        count(*) FILTER (mes_referencia IN (2, 3)) AS appended
    FROM despesas
    WHERE ano_referencia = 2026
)
SELECT unnest([1, 2, 3, 4, 5]) AS step,
    unnest(['deputados', 'despesas', 'despesas', 'despesas', 'despesas']) AS table_name,
    unnest(['truncate', 'if_empty', 'truncate', 'append', 'if_empty']) AS write_mode,
    unnest([true, true, true, true, appended = 0]) AS accepted,
    unnest([members, january, march, appended, if(appended = 0, january, appended)]) AS row_count,
    unnest([10, 21, 21, 21, 21]) AS column_count
FROM sizes
