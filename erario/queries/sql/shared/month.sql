ano_referencia, mes_referencia
