WITH $labelled
SELECT $month, id_deputado, cod_documento, tipo_despesa, cnpj_cpf_fornecedor, valor_liquido,
    nome_deputado, sigla_partido, sigla_uf, member_id IS NOT NULL AS member_found
FROM labelled
