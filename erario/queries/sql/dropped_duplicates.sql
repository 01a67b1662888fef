WITH $listings,
$snapshot_expenses,
compared AS (
    SELECT 'deputados' AS entidade, posicao, dt_carga, first(posicao) OVER rivals AS kept_posicao,
        content IS DISTINCT FROM first(content) OVER rivals AS differs
    FROM (
        SELECT *, struct_pack(uri_deputado, nome_deputado, sigla_partido, uri_partido, sigla_uf, id_legislatura,
            url_foto, email)
            AS content
        FROM typed_members
    )
    WINDOW rivals AS (PARTITION BY dt_carga, id_deputado ORDER BY posicao)
    UNION ALL
    SELECT 'despesas', posicao, dt_carga, first(posicao) OVER versions, content IS DISTINCT
        FROM first(content) OVER versions
    FROM (SELECT *, struct_pack($expense_attributes) AS content FROM typed_expenses)
    WINDOW versions AS (PARTITION BY $month, dt_carga, $expense_key ORDER BY posicao DESC)
)
FROM compared WHERE posicao <> kept_posicao
