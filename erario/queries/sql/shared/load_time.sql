TIMESTAMPTZ '2026-05-01 12:00:00+00' AS data_carga
