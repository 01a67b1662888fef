listed_months AS (
    SELECT $month, max(dt_carga) AS dt_carga
    FROM bronze_cargas
    WHERE entidade = 'despesas' AND ano_referencia + mes_referencia IS NOT NULL
    GROUP BY ALL
)
