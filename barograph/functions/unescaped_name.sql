-- escaped_name with its percent escapes undone, unless they are malformed.
CASE
    WHEN regexp_full_match(escaped_name, '([^%]|%[0-9A-Fa-f]{2})*')
        THEN coalesce(try(url_decode(escaped_name)), escaped_name)
    ELSE escaped_name
END
