-- For documents with distinct ids.
WITH RECURSIVE worded AS (
    SELECT
        doc_id,
        words: regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+')
    FROM documents
),
placed AS (SELECT doc_id, length: len(words), word: unnest(words), place: generate_subscripts(words, 1) FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, shingle: concat_ws(' ', word, lead(word) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w)
    FROM placed
    WINDOW w AS (PARTITION BY doc_id ORDER BY place)
    QUALIFY place <= greatest(length - 3, 1)
),
sets AS (SELECT doc_id, size: count(shingle) FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
held AS (FROM shingles JOIN sets USING (doc_id)),
links AS (
    SELECT a: one.doc_id, b: other.doc_id
    FROM held AS one JOIN held AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
),
reached AS (
    SELECT doc_id, doc_id AS other FROM sets
    UNION
    SELECT doc_id, b FROM reached JOIN links ON other = a
)
SELECT doc_id, n_shingles: size, component_id: min(other)
FROM sets JOIN reached USING (doc_id)
GROUP BY doc_id, size
