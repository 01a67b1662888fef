$scans,
member_records AS (SELECT record_position AS member_position, registro FROM fetched WHERE endpoint = 'list'
    AND ano = 0),
$typed_members,
entries AS (SELECT * EXCLUDE (registro), '/deputados/' || id_deputado || '/despesas' AS endpoint FROM typed_members)
