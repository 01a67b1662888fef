dealings AS (
    SELECT DISTINCT id_deputado AS member, cnpj_cpf_fornecedor AS supplier
    FROM despesas
    WHERE id_deputado IS NOT NULL AND cnpj_cpf_fornecedor <> ''
)
