WITH $listings,
days AS (
    SELECT dt_carga, row_number() OVER (ORDER BY dt_carga) AS step, lead(dt_carga) OVER (ORDER BY dt_carga) AS next_day
    FROM (SELECT DISTINCT dt_carga FROM bronze_deputados)
),
runs AS (
    SELECT *, step - row_number() OVER (PARTITION BY id_deputado, nome_deputado, sigla_partido, sigla_uf
        ORDER BY step) AS run
    FROM listings JOIN days USING (dt_carga)
)
SELECT id_deputado, min(dt_carga) AS valid_from, last(next_day ORDER BY step) AS valid_to, nome_deputado,
    sigla_partido, sigla_uf
FROM runs
GROUP BY id_deputado, nome_deputado, sigla_partido, sigla_uf, run
