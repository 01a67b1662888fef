-- Types the `registro` of every row of `member_records`.
member_texts AS (
    SELECT *, json_extract_string(
        CASE WHEN json_valid(registro) THEN registro END,
        ['/id', '/idLegislatura', '/uri', '/nome', '/siglaPartido', '/uriPartido', '/siglaUf', '/urlFoto', '/email']
    ) AS raw
    FROM member_records
),
typed_members AS (
    SELECT * EXCLUDE (raw, whole),
        whole[1] AS id_deputado, raw[3] AS uri_deputado, raw[4] AS nome_deputado, raw[5] AS sigla_partido,
        raw[6] AS uri_partido, raw[7] AS sigla_uf, whole[2] AS id_legislatura, raw[8] AS url_foto, raw[9] AS email
    FROM (SELECT *, list_transform(raw[1:2], $whole_number) AS whole FROM member_texts)
)
