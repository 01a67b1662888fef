WITH $dealings,
niche AS (FROM dealings QUALIFY count(*) OVER (PARTITION BY supplier) <= 20)
SELECT a.member AS member_a, b.member AS member_b, count(*) AS shared_suppliers
FROM niche a JOIN niche b ON a.supplier = b.supplier AND a.member < b.member
GROUP BY ALL
HAVING shared_suppliers >= 5
