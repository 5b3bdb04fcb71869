WITH runs AS (
    SELECT
        location_name,
        run_at,
        bool_or(is_good) AS is_ok,
        sum(is_ok::INT) OVER history AS successes,
        lead(run_at) OVER history AS next_run
    FROM ({{judged_responses}})
    GROUP BY location_name, run_at
    WINDOW history AS (PARTITION BY location_name ORDER BY run_at)
)
SELECT
    location_name,
    min(run_at) AS first_run,
    max(run_at) AS last_run,
    count(*) AS failed_runs,
    last(next_run ORDER BY run_at) AS recovered_at
FROM runs
WHERE NOT is_ok
GROUP BY location_name, successes
HAVING count(*) >= 2
