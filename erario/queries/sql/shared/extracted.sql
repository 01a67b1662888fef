$entries,
expense_records AS (
    SELECT ano AS ano_referencia, mes AS mes_referencia, member_position, record_position, registro,
        id_deputado AS listed_id
    FROM entries
    JOIN (FROM fetched QUALIFY bool_and(json_type(registro) = 'OBJECT') OVER (PARTITION BY endpoint, ano, mes))
        USING (endpoint)
    WHERE NOT EXISTS (FROM entries WHERE id_deputado IS NULL)
),
$typed_expenses,
extracted AS (SELECT * REPLACE (listed_id AS id_deputado) FROM typed_expenses),
run_members AS (FROM entries QUALIFY member_position = min(member_position) OVER (PARTITION BY id_deputado)),
run_expenses AS (
    FROM extracted
    QUALIFY row_number() OVER (PARTITION BY $month, $expense_key ORDER BY member_position DESC,
        record_position DESC) = 1
)
