SELECT 'dim_deputado' AS table_name, count(*) AS row_count, 10 AS column_count FROM (SELECT DISTINCT * FROM deputados)
UNION ALL
SELECT 'dim_partido', count(DISTINCT sigla_partido), 1 FROM deputados
UNION ALL
SELECT 'dim_fornecedor', count(DISTINCT [cnpj_cpf_fornecedor, nome_fornecedor]), 2
FROM despesas
WHERE cnpj_cpf_fornecedor || nome_fornecedor IS NOT NULL
UNION ALL
SELECT 'dim_tipo_despesa', count(DISTINCT tipo_despesa), 1 FROM despesas
UNION ALL
SELECT 'fato_despesas', count(*), 21 FROM despesas
