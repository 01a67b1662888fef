-- Walks through every recorded scan page by page, as a client would. The member list is scan (list, 0, 0).
attempts AS (
    SELECT *,
        row_number() OVER (PARTITION BY endpoint, ano, mes, pagina ORDER BY id_resposta) AS attempt,
        CASE WHEN status_http < 400 AND json_valid(corpo) THEN corpo END AS body,
        coalesce(json_type(body) = 'OBJECT', false) AS good,
        coalesce(json_array_length(body, '/dados'), 0)::BIGINT AS records
    FROM (FROM api_despesas UNION ALL BY NAME SELECT *, 'list' AS endpoint, 0 AS ano, 0 AS mes FROM api_deputados)
),
api_pages AS (
    SELECT endpoint, ano, mes, pagina,
        NOT bool_or(good) AS failed,
        coalesce(min(attempt) FILTER (good), 3) AS requests,
        coalesce(arg_min(records, attempt) FILTER (good), 0) AS records,
        arg_min(body, attempt) FILTER (good) AS body
    FROM attempts
    WHERE attempt <= 3
    GROUP BY ALL
),
asked AS (
    SELECT DISTINCT endpoint, ano, mes, 1::BIGINT AS pagina FROM attempts
    UNION ALL
    SELECT endpoint, ano, mes, pagina + 1 FROM asked JOIN api_pages USING (endpoint, ano, mes, pagina) WHERE records > 0
),
reached AS (FROM asked LEFT JOIN api_pages USING (endpoint, ano, mes, pagina)),
scans AS (
    SELECT endpoint, ano, mes,
        coalesce(bool_or(failed), false) AS failed,
        sum(coalesce(requests, 1))::BIGINT AS requests,
        if(bool_or(failed), 0, count(*) FILTER (records > 0)) AS pages,
        if(bool_or(failed), 0, coalesce(sum(records), 0))::BIGINT AS records
    FROM reached
    GROUP BY ALL
),
-- DuckDB can stall when it streams this to several readers at once.
fetched AS NOT MATERIALIZED (
    SELECT endpoint, ano, mes, coalesce(json_extract(body, '/dados/' || place)::VARCHAR, 'null') AS registro,
        row_number() OVER (PARTITION BY endpoint, ano, mes ORDER BY pagina, place) AS record_position
    FROM (SELECT *, unnest(range(records)) AS place FROM reached)
    SEMI JOIN (FROM scans WHERE NOT failed) USING (endpoint, ano, mes)
)
