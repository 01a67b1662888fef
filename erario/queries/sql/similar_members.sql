WITH $dealings,
sized AS (SELECT *, count(*) OVER (PARTITION BY member) AS suppliers FROM dealings QUALIFY suppliers >= 10)
SELECT a.member AS member_a, b.member AS member_b, count(*) AS shared_suppliers,
    count(*) / (a.suppliers + b.suppliers - count(*)) AS similarity
FROM sized a JOIN sized b ON a.supplier = b.supplier AND a.member < b.member
GROUP BY a.member, b.member, a.suppliers, b.suppliers
HAVING similarity >= 0.5
