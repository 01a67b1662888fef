WITH refunds AS (
    SELECT id_deputado, cnpj_cpf_fornecedor, data_documento, valor_liquido, count(*) AS refund_rows
    FROM despesas
    WHERE id_deputado IS NOT NULL AND cnpj_cpf_fornecedor <> '' AND data_documento IS NOT NULL AND valor_liquido < 0
    GROUP BY ALL
)
SELECT r.*, charge.*
FROM refunds r
LEFT JOIN LATERAL (
    SELECT c.data_documento AS charge_date, c.valor_liquido AS charge_amount
    FROM despesas c
    WHERE c.id_deputado = r.id_deputado AND c.cnpj_cpf_fornecedor = r.cnpj_cpf_fornecedor
        AND r.data_documento - c.data_documento BETWEEN 0 AND 90 AND c.valor_liquido >= -r.valor_liquido
    ORDER BY charge_date DESC, charge_amount
    LIMIT 1
) charge ON true
