WITH $labelled
SELECT sigla_partido, $spending, $spending_members FROM labelled GROUP BY ALL
