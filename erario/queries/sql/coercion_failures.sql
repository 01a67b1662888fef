WITH expense_records AS (FROM bronze_despesas),
$typed_expenses,
cells AS (
    SELECT $month, dt_carga, raw[place] AS written,
        ['id_deputado', 'ano', 'mes', 'cod_documento', 'cod_tipo_documento', 'cod_lote', 'parcela',
         'valor_documento', 'valor_liquido', 'valor_glosa', 'data_documento'][place] AS column_name,
        (whole::VARCHAR[] || money::VARCHAR[] || [issued::VARCHAR])[place] AS typed
    FROM expense_values, range(1, 12) AS places(place)
)
SELECT $month, dt_carga, column_name,
    count(*) - count(written) AS missing, count(written) - count(typed) AS failed, count(typed) AS converted
FROM cells
GROUP BY ALL
