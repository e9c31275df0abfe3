WITH RECURSIVE split AS (
    SELECT
        doc_id,
        regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^ \t-\r]+'
        ) AS words
    FROM documents
),
sets AS (
    SELECT
        doc_id,
        list_distinct([
            concat_ws(' ', words[n], words[n + 1], words[n + 2], words[n + 3])
            FOR n IN generate_series(1, greatest(len(words) - 3, least(len(words), 1)))
        ]) AS shingles,
        len(shingles) AS n_shingles
    FROM split
),
held AS (
    SELECT doc_id, n_shingles, unnest(shingles) AS shingle FROM sets
),
links AS (
    SELECT one.doc_id AS one_id, other.doc_id AS other_id
    FROM held AS one
    JOIN held AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
),
reachable(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT doc_id, other_id FROM reachable JOIN links ON reached = one_id
)
SELECT doc_id, n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sets
JOIN reachable USING (doc_id)
GROUP BY doc_id, n_shingles
