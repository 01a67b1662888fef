WITH counts AS (
    UNPIVOT (SELECT 'deputados' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM deputados)
        ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE non_null
    UNION ALL
    UNPIVOT (SELECT 'despesas' AS table_name, count(*) AS row_count, count(COLUMNS(*)) FROM despesas)
        ON COLUMNS(* EXCLUDE (table_name, row_count)) INTO NAME column_name VALUE non_null
)
SELECT table_name, column_name, replace(lower(split_part(data_type, ' ', 1)), 'varchar', 'string') AS data_type,
    row_count, non_null
FROM counts JOIN information_schema.columns USING (table_name, column_name)
