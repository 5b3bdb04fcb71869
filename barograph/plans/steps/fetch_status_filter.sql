SELECT
    response_id,
    CASE
        WHEN is_good THEN 'ok'
        WHEN http_status IS NULL THEN 'unanswered'
        WHEN http_status >= 400 THEN 'http_error'
        ELSE 'not_json'
    END AS verdict
FROM ({{judged_responses}})
