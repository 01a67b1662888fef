make_timestamp(epoch_us(max(data_carga)))::DATE
