WITH lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS core
    FROM (
        SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
        FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
    )
),
judged AS (
    SELECT *, core <> '' AND count(DISTINCT source) OVER (PARTITION BY core) >= 10 AS is_boilerplate
    FROM lines
),
rebuilt AS (
    SELECT
        doc_id,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT is_boilerplate), '') AS text,
        count(*) FILTER (is_boilerplate) AS n_removed_lines
    FROM judged
    GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(n_removed_lines, 0) AS n_removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
