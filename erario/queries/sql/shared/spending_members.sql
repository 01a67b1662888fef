count(DISTINCT id_deputado) AS quantidade_deputados
