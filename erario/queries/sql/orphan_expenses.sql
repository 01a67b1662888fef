WITH $listings
SELECT id_deputado, $spending, dt_carga AS last_listed, nome_deputado
FROM (FROM despesas ANTI JOIN deputados USING (id_deputado))
LEFT JOIN (FROM listings QUALIFY dt_carga = max(dt_carga) OVER (PARTITION BY id_deputado)) USING (id_deputado)
GROUP BY ALL
