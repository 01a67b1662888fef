SELECT $spending, $spending_members, mean(valor_liquido) AS media_valor_liquido,
    sum(COLUMNS('valor_(documento|glosa)')) AS "total_valor_\1",
    count(DISTINCT cnpj_cpf_fornecedor) AS quantidade_fornecedores,
        count(DISTINCT tipo_despesa) AS quantidade_tipos_despesa
FROM despesas
