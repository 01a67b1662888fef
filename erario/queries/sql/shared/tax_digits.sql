regexp_replace(cnpj_cpf_fornecedor, '[^0-9]', '', 'g')
