SELECT tipo_despesa FROM despesas EXCEPT SELECT NULL
