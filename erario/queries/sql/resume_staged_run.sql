WITH RECURSIVE $extracted,
runs AS (
    SELECT run_month,
        (SELECT count(*) FROM extracted WHERE ano_referencia = 2026 AND mes_referencia = run_month) AS landed,
        (SELECT count(*) FROM run_expenses WHERE ano_referencia = 2026 AND mes_referencia = run_month) AS kept,
        CASE
            WHEN EXISTS (FROM scans WHERE endpoint = 'list' AND failed)
                OR EXISTS (FROM entries WHERE id_deputado IS NULL)
                THEN 1
            WHEN EXISTS (FROM run_members WHERE nome_deputado IS NULL)
                OR (SELECT bool_or($breaks_a_rule) FROM run_expenses WHERE ano_referencia = 2026
                    AND mes_referencia = run_month)
                    IS NOT FALSE
                THEN 3
            ELSE 6
        END AS failing_step
    FROM range(2, 5) AS months(run_month)
)
SELECT 2026::BIGINT AS ano_referencia, run_month AS mes_referencia, stage,
    CASE WHEN step < failing_step THEN 'done' WHEN step = failing_step THEN 'failed' ELSE 'skipped' END AS status,
    CASE WHEN step < failing_step THEN if(step = 1, landed, kept) END AS expense_rows
FROM runs, (VALUES (1, 'extract'), (2, 'transform'), (3, 'quality'), (4, 'load'), (5, 'gold')) AS stages(step, stage)
