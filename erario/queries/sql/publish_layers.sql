SELECT folder, left(folder, 6) AS layer, count(*) AS records
FROM (
    SELECT 'bronze/deputados/dt_carga=' || dt_carga AS folder FROM bronze_deputados
    UNION ALL
    SELECT printf('bronze/despesas/ano=%d/mes=%02d/dt_carga=', $month) || dt_carga FROM bronze_despesas
    UNION ALL
    SELECT 'silver/deputados' FROM deputados
    UNION ALL
    SELECT printf('silver/despesas/ano=%d/mes=%02d', $month) FROM despesas
)
GROUP BY ALL
