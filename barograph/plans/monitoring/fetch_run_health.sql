SELECT
    run_at,
    count(DISTINCT location_name) AS locations,
    locations - count(DISTINCT location_name) FILTER (is_good) AS failed_locations,
    count(*) AS calls,
    count(*) FILTER (attempt > 1) AS retries,
    list(elapsed_ms ORDER BY elapsed_ms)[(95 * count(elapsed_ms) + 99) // 100] AS p95_ms,
    CASE WHEN lag(run_at) OVER runs IS NOT NULL THEN
        greatest(0, floor((epoch(run_at) - epoch(lag(run_at) OVER runs)) / 3600) - 1)::BIGINT
    END AS missed_before
FROM ({{judged_responses}})
GROUP BY run_at
WINDOW runs AS (ORDER BY run_at)
