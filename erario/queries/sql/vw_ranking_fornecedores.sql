SELECT nome_fornecedor, cnpj_cpf_fornecedor, $spending, $spending_members FROM despesas GROUP BY ALL
