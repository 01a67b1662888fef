WITH RECURSIVE paid AS (
    SELECT 'm' || id_deputado AS member, 's' || cnpj_cpf_fornecedor AS supplier, sum(valor_liquido)::DOUBLE AS weight
    FROM despesas
    WHERE cnpj_cpf_fornecedor <> '' AND id_deputado IS NOT NULL AND valor_liquido > 0
    GROUP BY ALL
),
arcs AS MATERIALIZED (
    SELECT node, target, weight / sum(weight) OVER (PARTITION BY node) AS share, count(DISTINCT node) OVER () AS nodes
    FROM (SELECT member AS node, supplier AS target, weight FROM paid UNION ALL SELECT supplier, member, weight
        FROM paid)
),
scores AS (
    SELECT DISTINCT 0 AS step, node, 1 / nodes AS score FROM arcs
    UNION ALL
    SELECT step + 1, target, 0.15 / nodes + 0.85 * sum(score * share)
    FROM scores JOIN arcs USING (node)
    WHERE step < 20
    GROUP BY step, target, nodes
)
SELECT node[2:] AS cnpj_cpf_fornecedor, score FROM scores WHERE step = 20 AND node[1] = 's'
