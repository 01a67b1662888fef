SELECT id_deputado, cod_documento, max(parcela) AS last_instalment,
    last_instalment - count(DISTINCT parcela) AS missing, $spending
FROM despesas
WHERE parcela > 0 AND cod_documento IS NOT NULL
GROUP BY id_deputado, cod_documento
HAVING missing > 0
