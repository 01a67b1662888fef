WITH RECURSIVE $entries
SELECT member_position, registro ->> '/id' AS id, registro ->> '/nome' AS nome, DATE '2026-05-01' AS dt_carga, registro
FROM member_records
