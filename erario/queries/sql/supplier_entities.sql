WITH RECURSIVE named AS (
    SELECT $tax_digits AS tax_id, nullif($normalised_name, '') AS name, sum(valor_liquido) AS net
    FROM despesas
    WHERE tax_id <> ''
    GROUP BY ALL
),
connected AS (
    SELECT tax_id, tax_id AS other FROM named
    UNION
    SELECT connected.tax_id, b.tax_id FROM connected JOIN named a ON a.tax_id = other JOIN named b USING (name)
)
SELECT connected.tax_id, min(other) AS entity_id, count(DISTINCT other) AS entity_size, sum(net) AS entity_valor_liquido
FROM connected JOIN named ON named.tax_id = other
GROUP BY ALL
