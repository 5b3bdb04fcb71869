SELECT
    submission_id,
    latitude_text AS typed_latitude,
    longitude_text AS typed_longitude,
    latitude,
    longitude
FROM ({{typed_submissions}})
