WITH $labelled
SELECT sigla_uf, $spending, $spending_members FROM labelled GROUP BY ALL
