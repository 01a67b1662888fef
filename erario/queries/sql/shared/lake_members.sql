-- The latest snapshots among the lake's array files, their elements, and the members cleaned from them.
lake_files AS (
    SELECT caminho,
        unnest(regexp_extract(
            caminho, '^bronze/(?:deputados|despesas/ano=([0-9]{4})/mes=([0-9]{2}))/dt_carga=([0-9-]{10})/[^/]*\.json\z',
            ['y', 'm', 'd']
        )),
        CASE WHEN json_valid(conteudo) THEN conteudo END AS body
    FROM lago_arquivos
),
newest_files AS (
    SELECT caminho, body, try_cast(y AS BIGINT) AS ano_referencia, try_cast(m AS BIGINT) AS mes_referencia,
        try_cast(d AS DATE) AS dt_carga,
        bool_or(json_type(body) IS DISTINCT FROM 'ARRAY') OVER (PARTITION BY y, m, d) AS refused
    FROM lake_files
    WHERE d <> ''
    QUALIFY d = max(d) OVER (PARTITION BY y, m)
),
lake_records AS (
    SELECT $month, caminho, place, json_extract(body, '/' || place)::VARCHAR AS registro
    FROM (SELECT *, unnest(range(json_array_length(body)::BIGINT)) AS place FROM newest_files WHERE NOT refused)
),
member_records AS (SELECT caminho, place, registro FROM lake_records WHERE ano_referencia IS NULL),
$typed_members,
lake_members AS (
    SELECT * EXCLUDE (caminho, place, registro), $load_time
    FROM typed_members
    QUALIFY row_number() OVER (PARTITION BY id_deputado ORDER BY caminho, place) = 1
)
