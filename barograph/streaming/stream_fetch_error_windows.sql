SELECT
    window_start,
    window_start + INTERVAL 60 MINUTES AS window_end,
    count(*) AS calls,
    count(*) FILTER (NOT is_good) AS failures,
    count(*) FILTER (http_status = 429) AS throttled,
    count(*) FILTER (http_status IS NULL) AS unanswered,
    5 * failures > calls AS is_alert
FROM (
    SELECT
        is_good,
        http_status,
        to_timestamp((floor(epoch(requested_at) / 900) - unnest(range(4))) * 900)
        AS window_start
    FROM ({{judged_responses}})
)
GROUP BY window_start
