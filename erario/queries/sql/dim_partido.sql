SELECT sigla_partido FROM deputados EXCEPT SELECT NULL
