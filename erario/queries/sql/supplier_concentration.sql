WITH shares AS (
    SELECT ano_referencia, tipo_despesa, sum(valor_liquido) AS net,
        net / sum(net) OVER (PARTITION BY ano_referencia, tipo_despesa) AS share
    FROM despesas
    WHERE cnpj_cpf_fornecedor <> '' AND valor_liquido > 0
    GROUP BY ano_referencia, tipo_despesa, cnpj_cpf_fornecedor
)
SELECT ano_referencia, tipo_despesa, sum(net) AS total_valor_liquido, count(*) AS quantidade_fornecedores,
    max(share) AS top_share, sum(share * share) AS concentration
FROM shares
GROUP BY ALL
