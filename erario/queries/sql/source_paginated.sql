WITH RECURSIVE $scans
FROM scans SEMI JOIN api_despesas USING (endpoint, ano, mes)
