SELECT
    location_name,
    row_number() OVER (PARTITION BY id ORDER BY round(metres), other_id)::INT AS place,
    other_name AS neighbour_name,
    round(metres)::BIGINT AS distance_m
FROM ({{location_distances}})
WHERE id <> other_id
QUALIFY place <= 3
