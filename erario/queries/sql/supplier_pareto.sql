WITH totals AS (
    SELECT cnpj_cpf_fornecedor, sum(valor_liquido) AS net
    FROM despesas
    WHERE cnpj_cpf_fornecedor <> ''
    GROUP BY ALL
    HAVING net > 0
),
ranked AS (
    SELECT *, row_number() OVER largest AS supplier_rank, sum(net) OVER largest AS so_far,
        sum(net) OVER () AS everything
    FROM totals
    WINDOW largest AS (ORDER BY net DESC, cnpj_cpf_fornecedor)
)
SELECT cnpj_cpf_fornecedor, net AS total_valor_liquido, supplier_rank, so_far / everything AS cumulative_share,
    CASE WHEN so_far - net < 0.80 * everything THEN 'A'
        WHEN so_far - net < 0.95 * everything THEN 'B' ELSE 'C' END AS tier
FROM ranked
