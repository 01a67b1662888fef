trim(regexp_replace(lower(nome_fornecedor), '[ \t\r\n]+', ' ', 'g'), ' ')
