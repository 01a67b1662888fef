SELECT COLUMNS('_fornecedor') FROM despesas WHERE COLUMNS('_fornecedor') IS NOT NULL GROUP BY ALL
