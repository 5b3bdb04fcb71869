SELECT
    response_id,
    try_cast(body ->> 'generationtime_ms' AS DOUBLE) AS generationtime_ms,
    coalesce(array_to_string(
        list_sort(
            list_distinct(list_filter(json_keys(body), lambda name: name <> 'generationtime_ms'))
        ), ','
    ), '') AS kept_fields
FROM ({{judged_responses}})
WHERE is_good
