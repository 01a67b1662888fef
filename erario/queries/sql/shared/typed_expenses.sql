-- Types the `registro` of every row of `expense_records`.
expense_texts AS (
    SELECT *, json_extract_string(
        CASE WHEN json_valid(registro) THEN registro END,
        ['/idDeputado', '/ano', '/mes', '/codDocumento', '/codTipoDocumento', '/codLote', '/parcela',
         '/valorDocumento', '/valorLiquido', '/valorGlosa', '/dataDocumento', '/tipoDespesa', '/tipoDocumento',
         '/numDocumento', '/urlDocumento', '/nomeFornecedor', '/cnpjCpfFornecedor', '/numRessarcimento']
    ) AS raw
    FROM expense_records
),
expense_values AS (
    SELECT *,
        list_transform(raw[1:7], $whole_number) AS whole,
        list_transform(raw[8:10], lambda t: CASE
            WHEN $is_numeral THEN try_cast(trim(t) AS DECIMAL(18, 2)) END) AS money,
        CASE WHEN regexp_full_match(raw[11], '[0-9]{4}-[0-9]{2}-[0-9]{2}([T ].*)?', 's')
            THEN try_cast(left(raw[11], 10) AS DATE)
        END AS issued
    FROM expense_texts
),
typed_expenses AS (
    SELECT * EXCLUDE (raw, whole, money, issued),
        whole[1] AS id_deputado, whole[2] AS ano, whole[3] AS mes, raw[12] AS tipo_despesa,
        whole[4] AS cod_documento, raw[13] AS tipo_documento, whole[5] AS cod_tipo_documento,
        issued AS data_documento, raw[14] AS num_documento, money[1] AS valor_documento, raw[15] AS url_documento,
        raw[16] AS nome_fornecedor, raw[17] AS cnpj_cpf_fornecedor, money[2] AS valor_liquido,
        money[3] AS valor_glosa, raw[18] AS num_ressarcimento, whole[6] AS cod_lote, whole[7] AS parcela
    FROM expense_values
)
