WITH named AS (
    SELECT $tax_digits AS tax_id, nome_fornecedor AS name, valor_liquido,
        count(nome_fornecedor) OVER (PARTITION BY $tax_digits, nome_fornecedor) AS uses
    FROM despesas
)
SELECT tax_id, first(name ORDER BY uses DESC, name) AS nome_fornecedor, count(DISTINCT name) AS name_variants, $spending
FROM named
WHERE tax_id <> ''
GROUP BY ALL
