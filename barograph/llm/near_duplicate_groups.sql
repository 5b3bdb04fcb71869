WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+'
        ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id, shingle
    FROM (
        SELECT
            doc_id,
            unnest([
                concat_ws(' ', words[i], words[i + 1], words[i + 2], words[i + 3], words[i + 4])
                FOR i IN range(1, greatest(len(words) - 4, 1) + 1)
            ]) AS shingle
        FROM worded
        WHERE len(words) > 0
    )
),
sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM (shingles JOIN sizes USING (doc_id)) a
    JOIN (shingles JOIN sizes USING (doc_id)) b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 75 * (a.size + b.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS via FROM documents
    UNION
    SELECT reached.doc_id, other FROM reached JOIN links ON via = links.doc_id
)
SELECT doc_id, coalesce(any_value(size), 0) AS n_shingles, min(via) AS component_id
FROM reached LEFT JOIN sizes USING (doc_id)
GROUP BY doc_id
