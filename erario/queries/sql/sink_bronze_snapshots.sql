WITH $snapshot_sizes
SELECT *, dt_carga = max(dt_carga) OVER (PARTITION BY entidade, $month) AS is_latest FROM snapshot_sizes
