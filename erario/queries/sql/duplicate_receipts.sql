SELECT cnpj_cpf_fornecedor, num_documento, data_documento, valor_documento,
    count(DISTINCT [id_deputado, cod_documento, cod_lote]) AS claims, $spending_members,
    valor_documento::DECIMAL(38, 2) * (claims - 1) AS excess_amount
FROM despesas
WHERE cnpj_cpf_fornecedor <> '' AND num_documento <> '' AND data_documento IS NOT NULL AND valor_documento > 0
GROUP BY 1, 2, 3, 4
HAVING claims > 1
