SELECT DISTINCT * FROM deputados
