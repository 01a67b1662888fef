id_deputado, ano, mes, cod_documento, cod_lote, parcela
