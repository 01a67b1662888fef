SELECT id_deputado, cnpj_cpf_fornecedor, $spending,
    row_number() OVER (PARTITION BY id_deputado ORDER BY total_valor_liquido DESC,
        cnpj_cpf_fornecedor)::INTEGER AS supplier_rank
FROM despesas
WHERE cnpj_cpf_fornecedor <> '' AND id_deputado IS NOT NULL AND valor_liquido IS NOT NULL
GROUP BY id_deputado, cnpj_cpf_fornecedor
QUALIFY supplier_rank <= 3
