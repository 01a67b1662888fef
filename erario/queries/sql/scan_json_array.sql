WITH $archived
SELECT caminho, record_position, false AS malformed, id_deputado, ano, mes, nome_fornecedor, valor_liquido
    FROM typed_expenses
UNION ALL BY NAME
SELECT caminho, 0 AS record_position, malformed FROM files WHERE malformed
