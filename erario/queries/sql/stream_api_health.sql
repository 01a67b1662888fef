SELECT to_timestamp(floor(epoch(recebido_em) / 600) * 600) AS window_start, count(*) AS attempts,
    count(*) FILTER (status_http IS NULL) AS timeouts,
    count(*) FILTER (status_http >= 400) AS http_errors,
    count(*) FILTER (status_http < 400 AND json_type(if(json_valid(corpo), corpo, NULL)) IS DISTINCT
        FROM 'OBJECT') AS bad_bodies,
    (timeouts + http_errors + bad_bodies) / attempts AS failure_rate
FROM api_despesas
GROUP BY window_start
