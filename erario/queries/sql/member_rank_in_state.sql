WITH $labelled,
totals AS (
    SELECT ano_referencia, id_deputado, sigla_uf, sum(valor_liquido) AS total_valor_liquido
    FROM labelled
    WHERE valor_liquido IS NOT NULL AND sigla_uf IS NOT NULL
    GROUP BY ALL
)
SELECT *, count(*) OVER same_state AS peers,
    rank() OVER (same_state ORDER BY total_valor_liquido DESC) AS state_rank,
    median(total_valor_liquido::DOUBLE) OVER same_state AS state_median
FROM totals
WINDOW same_state AS (PARTITION BY ano_referencia, sigla_uf)
