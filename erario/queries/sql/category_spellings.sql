WITH written AS (
    SELECT tipo_despesa, regexp_extract_all(strip_accents(lower(tipo_despesa)), '[\p{L}\p{N}]+') AS words, $spending
    FROM despesas
    WHERE tipo_despesa IS NOT NULL
    GROUP BY ALL
)
SELECT * EXCLUDE (words),
    first(tipo_despesa) OVER (PARTITION BY words ORDER BY quantidade_despesas DESC, tipo_despesa) AS usual_spelling
FROM written
