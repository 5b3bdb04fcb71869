-- The instant that time_text names.
CASE WHEN regexp_full_match(
    time_text, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(Z|[+-]\d\d(:?\d\d)?)?)?'
) THEN try_cast(
    time_text || CASE length(time_text) WHEN 16 THEN ':00Z' WHEN 19 THEN 'Z' ELSE '' END
        AS TIMESTAMPTZ
) END
