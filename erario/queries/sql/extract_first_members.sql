WITH RECURSIVE $entries,
tried AS (FROM entries WHERE member_position <= 5)
SELECT member_position, id_deputado, nome_deputado, coalesce(failed, false) AS failed, coalesce(records, 0) AS records
FROM tried LEFT JOIN (FROM scans WHERE ano = 2026 AND mes = 3) USING (endpoint)
WHERE NOT EXISTS (FROM tried WHERE id_deputado IS NULL)
