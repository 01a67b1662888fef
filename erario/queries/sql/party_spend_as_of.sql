WITH $listings,
dated AS (SELECT *, coalesce(data_documento, make_date($month, 1)) AS dt_carga FROM despesas)
SELECT ano_referencia, sigla_partido, $spending, $spending_members
FROM dated ASOF LEFT JOIN listings USING (id_deputado, dt_carga)
GROUP BY ALL
