WITH RECURSIVE $extracted
SELECT member_position, record_position, id_deputado, cod_documento, valor_liquido,
    json_merge_patch(
        json_merge_patch(registro, '{"idDeputado": null}'), json_object('idDeputado', id_deputado)
    )::VARCHAR AS registro
FROM extracted
WHERE ano_referencia = 2026 AND mes_referencia = 3
