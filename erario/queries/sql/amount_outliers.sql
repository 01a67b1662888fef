WITH placed AS (
    SELECT *, row_number() OVER (category ORDER BY valor_liquido) AS place, count(*) OVER category AS n
    FROM despesas
    WHERE valor_liquido > 0
    WINDOW category AS (PARTITION BY tipo_despesa)
),
quartiles AS (
    SELECT *,
        sum(valor_liquido) FILTER (place = (n + 3) // 4) OVER (PARTITION BY tipo_despesa) AS q1,
        sum(valor_liquido) FILTER (place = (3 * n + 3) // 4) OVER (PARTITION BY tipo_despesa) AS q3
    FROM placed
)
SELECT $month, id_deputado, cod_documento, tipo_despesa, valor_liquido, q3 + 3 * (q3 - q1) AS fence
FROM quartiles
WHERE valor_liquido > fence
