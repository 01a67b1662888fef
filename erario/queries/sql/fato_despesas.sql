SELECT * FROM despesas
