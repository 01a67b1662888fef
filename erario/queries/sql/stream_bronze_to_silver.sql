WITH $snapshot_expenses
SELECT * EXCLUDE (posicao, registro) FROM snapshot_expenses QUALIFY dt_carga = max(dt_carga) OVER (PARTITION BY $month)
