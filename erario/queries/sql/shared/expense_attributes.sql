tipo_despesa, tipo_documento, cod_tipo_documento, data_documento, num_documento, valor_documento,
url_documento, nome_fornecedor, cnpj_cpf_fornecedor, valor_liquido, valor_glosa, num_ressarcimento
