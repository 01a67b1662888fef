WITH $listings
SELECT * EXCLUDE (posicao, dt_carga, registro), min(dt_carga) OVER member AS first_seen,
    max(dt_carga) OVER member AS last_seen
FROM listings
WINDOW member AS (PARTITION BY id_deputado)
QUALIFY dt_carga = last_seen
