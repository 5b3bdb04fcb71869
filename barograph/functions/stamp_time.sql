-- The minute that the twelve digits in stamp name.
CASE WHEN strftime(try_strptime(stamp, '%Y%m%d%H%M'), '%Y%m%d%H%M') = stamp
    THEN try_strptime(stamp, '%Y%m%d%H%M') AT TIME ZONE 'UTC'
END
