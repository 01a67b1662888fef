SELECT nome_fornecedor, cnpj_cpf_fornecedor, $spending FROM despesas GROUP BY ALL
