WITH RECURSIVE $extracted,
march AS (FROM run_expenses WHERE ano_referencia = 2026 AND mes_referencia = 3)
SELECT id_deputado, nome_deputado, sigla_partido, sigla_uf, $spending, mean(valor_liquido) AS media_valor_liquido
FROM march JOIN run_members USING (id_deputado)
WHERE NOT EXISTS (FROM march WHERE $breaks_a_rule) AND NOT EXISTS (FROM run_members WHERE nome_deputado IS NULL)
GROUP BY ALL
