member_records AS (FROM bronze_deputados),
$typed_members,
listings AS (
    FROM typed_members
    WHERE id_deputado IS NOT NULL
    QUALIFY posicao = min(posicao) OVER (PARTITION BY id_deputado, dt_carga)
)
