member_records AS (
    FROM bronze_deputados WHERE dt_carga = (SELECT max(dt_carga) FROM bronze_cargas WHERE entidade = 'deputados')
),
$typed_members,
clean_members AS (
    SELECT * EXCLUDE (posicao, dt_carga, registro), $load_time
    FROM typed_members
    QUALIFY posicao = min(posicao) OVER (PARTITION BY id_deputado)
)
