snapshot_sizes AS (
    SELECT entidade, $month, dt_carga,
        CASE entidade
            WHEN 'deputados' THEN (SELECT count(*) FROM bronze_deputados r WHERE r.dt_carga = c.dt_carga)
            WHEN 'despesas' THEN (
                SELECT count(*) FROM bronze_despesas r
                WHERE r.dt_carga = c.dt_carga AND r.ano_referencia = c.ano_referencia
                    AND r.mes_referencia = c.mes_referencia
            )
            ELSE 0
        END AS records
    FROM bronze_cargas c
)
