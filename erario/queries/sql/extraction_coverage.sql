WITH RECURSIVE $entries,
judged AS (
    SELECT *, EXISTS (FROM entries WHERE entries.endpoint = scans.endpoint) AS listed
    FROM scans SEMI JOIN api_despesas USING (endpoint, ano, mes)
)
SELECT ano AS ano_referencia, mes AS mes_referencia,
    (SELECT count(DISTINCT id_deputado) FROM entries) AS listed_members,
    count(*) FILTER (listed AND records > 0) AS with_expenses,
    count(*) FILTER (listed AND records = 0 AND NOT judged.failed) AS without_expenses,
    count(*) FILTER (listed AND judged.failed) AS failed,
    (SELECT count(DISTINCT id_deputado) FROM entries) - count(*) FILTER (listed) AS not_scanned,
    count(*) FILTER (NOT listed) AS unlisted_scans
FROM judged
GROUP BY ano, mes
