WITH $labelled
SELECT nome_deputado, sigla_partido, sigla_uf, $spending FROM labelled GROUP BY ALL
