WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), starts AS (
    SELECT doc_id, unnest(list_transform(
        range(1, greatest(len(words) - 1, 2)), lambda i: array_to_string(words[i : i + 2], ' ')
    )) AS shingle
    FROM worded
    WHERE len(words) > 0
), shingles AS (
    SELECT doc_id, shingle, count(*) OVER (PARTITION BY doc_id) AS size
    FROM (SELECT DISTINCT * FROM starts)
), links AS (
    SELECT a.doc_id, b.doc_id AS other_id
    FROM shingles AS a JOIN shingles AS b ON a.shingle = b.shingle AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))
), reachable AS (
    SELECT doc_id, doc_id AS other_id FROM documents
    UNION
    SELECT reachable.doc_id, links.other_id
    FROM reachable JOIN links ON links.doc_id = reachable.other_id
)
SELECT doc_id,
    (SELECT count(*) FROM shingles WHERE shingles.doc_id = reachable.doc_id) AS n_shingles,
    min(other_id) AS component_id,
    (SELECT count(*) FROM links WHERE links.doc_id = reachable.doc_id) AS n_links
FROM reachable
GROUP BY doc_id
