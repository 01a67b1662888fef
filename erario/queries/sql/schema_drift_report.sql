WITH records AS (
    SELECT entidade, dt_carga, known, CASE WHEN json_valid(registro) THEN registro ELSE '{}' END AS body
    FROM (
        SELECT 'deputados' AS entidade, dt_carga, registro,
            string_split('id uri nome siglaPartido uriPartido siglaUf idLegislatura urlFoto email', ' ') AS known
        FROM bronze_deputados
        UNION ALL
        SELECT 'despesas', dt_carga, registro, string_split(
            'idDeputado ano mes tipoDespesa codDocumento tipoDocumento codTipoDocumento dataDocumento numDocumento '
            || 'valorDocumento urlDocumento nomeFornecedor cnpjCpfFornecedor valorLiquido valorGlosa numRessarcimento '
            || 'codLote parcela', ' ')
        FROM bronze_despesas
    )
),
fields AS (SELECT DISTINCT entidade, dt_carga, unnest(known || json_keys(body)) AS field_name FROM records)
SELECT entidade, dt_carga, field_name, list_contains(known, field_name) AS expected,
    count(*) FILTER (kind <> 'NULL') AS with_value,
    count(*) FILTER (kind = 'NULL') AS with_null,
    count(*) FILTER (kind IS NULL) AS absent
FROM (SELECT *, json_type(body, '/' || field_name) AS kind FROM records JOIN fields USING (entidade, dt_carga))
GROUP BY ALL
