-- Each response once, and whether it is good.
SELECT *, coalesce(http_status < 400, false) AND ({{is_json_object}}) AS is_good
FROM (SELECT DISTINCT *, body AS json_text FROM fetch_responses)
