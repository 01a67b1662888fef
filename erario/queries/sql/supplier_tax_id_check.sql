WITH ids AS (
    SELECT cnpj_cpf_fornecedor, $tax_digits AS digits, $spending
    FROM despesas
    WHERE cnpj_cpf_fornecedor IS NOT NULL
    GROUP BY ALL
),
remainders AS (
    SELECT digits, checked,
        sum(try_cast(digits[checked - back] AS INTEGER) * if(length(digits) = 14 AND back > 8, back - 7,
            back + 1)) % 11 AS r
    FROM (SELECT DISTINCT digits, unnest([length(digits) - 1, length(digits)]) AS checked FROM ids),
        range(1, 14) AS steps(back)
    WHERE length(digits) IN (11, 14) AND back < checked AND digits <> repeat(digits[1], length(digits))
    GROUP BY ALL
)
SELECT ids.*, CASE length(digits) WHEN 14 THEN 'cnpj' WHEN 11 THEN 'cpf' ELSE 'other' END AS kind,
    coalesce(holds, false) AS valid
FROM ids
LEFT JOIN (SELECT digits, bool_and(digits[checked] = if(r < 2, 0, 11 - r)::VARCHAR) AS holds
    FROM remainders GROUP BY ALL) USING (digits)
