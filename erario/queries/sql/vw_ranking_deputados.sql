WITH $labelled
SELECT member_id AS id_deputado, nome_deputado, sigla_partido, sigla_uf, $spending,
    mean(valor_liquido) AS media_valor_liquido
FROM labelled
GROUP BY ALL
