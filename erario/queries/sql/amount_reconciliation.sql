SELECT $month, tipo_despesa, count(*) AS quantidade_despesas,
    count(*) - count(gap) AS incomplete,
    count(*) FILTER (gap <> 0) AS mismatched,
    coalesce(sum(gap), 0) AS total_gap,
    sum(valor_glosa) FILTER (gap IS NOT NULL)
        / nullif(sum(valor_documento) FILTER (gap IS NOT NULL), 0) AS disallowed_share
FROM (SELECT *, valor_documento::DECIMAL(38, 2) - valor_glosa - valor_liquido AS gap FROM despesas)
GROUP BY ALL
