files AS (
    SELECT caminho,
        CASE WHEN json_valid(conteudo) THEN conteudo END AS body,
        json_type(body) IS DISTINCT FROM 'ARRAY' AS malformed
    FROM bronze_arquivos
),
expense_records AS (
    SELECT caminho, place + 1 AS record_position, json_extract(body, '/' || place)::VARCHAR AS registro
    FROM (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS place FROM files WHERE NOT malformed)
),
$typed_expenses
