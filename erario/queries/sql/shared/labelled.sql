labelled AS (
    FROM despesas
    LEFT JOIN (SELECT DISTINCT id_deputado AS member_id, nome_deputado, sigla_partido, sigla_uf FROM deputados)
        ON member_id = id_deputado
)
