WITH steps AS (
    SELECT
        location_name,
        captured_at,
        file_digest,
        coalesce(file_digest <> lag(file_digest) OVER (
            PARTITION BY location_name ORDER BY captured_at
        ), false)
            AS is_change,
        captured_at > min(captured_at) OVER (PARTITION BY location_name, file_digest) AS was_seen
    FROM ({{captures}})
), numbered AS (
    SELECT *, sum(is_change::INT) OVER (PARTITION BY location_name ORDER BY captured_at) AS stretch
    FROM steps
), timed AS (
    SELECT
        *,
        epoch(captured_at) - min(epoch(captured_at)) OVER (
            PARTITION BY location_name, stretch
        ) AS seconds
    FROM numbered
)
SELECT
    location_name,
    count(*) AS captures,
    count(DISTINCT file_digest) AS payloads,
    count(*) FILTER (is_change) AS changes,
    count(*) FILTER (is_change AND was_seen) AS reverts,
    (max(seconds) / 60)::BIGINT AS longest_unchanged_minutes
FROM timed
GROUP BY ALL
