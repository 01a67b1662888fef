WITH $labelled
SELECT grouping(ano_referencia, sigla_partido, sigla_uf, tipo_despesa)::INTEGER AS rolled_up,
    ano_referencia, sigla_partido, sigla_uf, tipo_despesa, $spending, $spending_members
FROM labelled
GROUP BY CUBE (ano_referencia, sigla_partido, sigla_uf, tipo_despesa)
HAVING count(*) > 0
