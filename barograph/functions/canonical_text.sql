-- json_text, an object, with sorted keys, escaped characters and no generation time.
list_transform(
    [json_normalize(json_remove(json_text, '$.generationtime_ms'))::VARCHAR],
    lambda sorted: list_reduce(
        list_distinct(regexp_extract_all(sorted, '[^\x00-\x7e]')),
        lambda done, letter: replace(done, letter, CASE
            WHEN unicode(letter) < 65536 THEN printf('\u%04x', unicode(letter))
            ELSE printf(
                '\u%04x\u%04x', 55232 + (unicode(letter) >> 10), 56320 + unicode(letter) % 1024
            )
        END),
        sorted
    )
)[1]
