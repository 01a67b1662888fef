SELECT *, 'error' AS severity, violations = 0 AS passed
FROM (
    SELECT unnest([
        {check_name: 'exists', column_name: '*', violations: 0},
        {check_name: 'not_empty', column_name: '*', violations: (count(*) = 0)::BIGINT},
        {check_name: 'required_columns', column_name: '*', violations: 0},
        {check_name: 'not_null', column_name: 'id_deputado', violations: count(*) - count(id_deputado)},
        {check_name: 'not_null', column_name: 'nome_deputado', violations: count(*) - count(nome_deputado)},
        {check_name: 'unique_key', column_name: 'id_deputado', violations: count(*) - count(DISTINCT [id_deputado])}
    ], recursive := true)
    FROM deputados
)
