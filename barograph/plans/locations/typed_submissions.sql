-- Each submission once, with its coordinates as numbers where they are numbers that fit.
SELECT
    * RENAME (latitude AS latitude_text, longitude AS longitude_text),
    regexp_full_match(latitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *') AS latitude_is_number,
    regexp_full_match(longitude, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AS longitude_is_number,
    CASE WHEN latitude_is_number THEN
        try_cast(round(try_cast(latitude AS DECIMAL(38, 20)), 6) AS DECIMAL(9, 6))
    END AS latitude,
    CASE WHEN longitude_is_number THEN
        try_cast(round(try_cast(longitude AS DECIMAL(38, 20)), 6) AS DECIMAL(9, 6))
    END AS longitude
FROM (SELECT DISTINCT * FROM config_submissions)
