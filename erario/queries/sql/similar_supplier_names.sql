-- Two names are one edit apart if they agree before and after a gap of at most one character in each.
WITH spellings AS (SELECT $normalised_name AS name, count(*) AS uses FROM despesas WHERE name <> '' GROUP BY ALL),
gaps AS (
    SELECT name, uses, md5(left(name, cut)) AS head, md5(substr(name, cut + 1 + width)) AS tail
    FROM (SELECT *, unnest(generate_series(0, length(name))) AS cut FROM spellings), range(2) AS widths(width)
)
SELECT DISTINCT a.name AS name_a, b.name AS name_b, a.uses AS rows_a, b.uses AS rows_b
FROM gaps a JOIN gaps b USING (head, tail)
WHERE a.name < b.name
