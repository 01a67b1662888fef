WITH RECURSIVE $scans,
failures AS (
    SELECT endpoint, ano, mes, pagina FROM reached SEMI JOIN api_despesas USING (endpoint, ano, mes) WHERE failed
),
second_pages AS (
    SELECT endpoint, ano, mes, pagina, failed, records FROM api_pages ANTI JOIN failures
        USING (endpoint, ano, mes, pagina)
    UNION ALL
    SELECT endpoint, ano, mes, pagina, NOT bool_or(good), coalesce(arg_min(records, attempt) FILTER (good), 0)
    FROM attempts SEMI JOIN failures USING (endpoint, ano, mes, pagina)
    WHERE attempt <= 6
    GROUP BY ALL
),
asked_again AS (
    SELECT endpoint, ano, mes, pagina AS failed_page, 1::BIGINT AS pagina FROM failures
    UNION ALL
    SELECT endpoint, ano, mes, failed_page, pagina + 1
    FROM asked_again JOIN second_pages USING (endpoint, ano, mes, pagina)
    WHERE records > 0
)
SELECT endpoint, ano, mes, failed_page, NOT bool_or(failed) AS recovered,
    if(bool_or(failed), 0, sum(records))::BIGINT AS records
FROM asked_again JOIN second_pages USING (endpoint, ano, mes, pagina)
GROUP BY ALL
