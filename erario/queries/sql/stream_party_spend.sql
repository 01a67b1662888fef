WITH $labelled
SELECT sigla_partido, sigla_uf, $spending FROM labelled GROUP BY ALL
