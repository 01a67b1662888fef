WITH $clean_expenses,
stale AS (
    FROM listed_months LEFT JOIN (SELECT $month, $last_load_day AS stored_on FROM despesas GROUP BY ALL) USING ($month)
    WHERE stored_on IS NULL OR dt_carga > stored_on
)
SELECT $month, id_deputado, $spending, false AS refreshed FROM despesas ANTI JOIN stale USING ($month) GROUP BY ALL
UNION ALL
SELECT $month, id_deputado, $spending, true FROM clean_expenses SEMI JOIN stale USING ($month) GROUP BY ALL
