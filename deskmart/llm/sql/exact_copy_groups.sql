WITH normalised AS (
    SELECT doc_id, text: regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') FROM documents
)
SELECT
    doc_id,
    keep_id: min(doc_id) OVER equal_texts,
    group_size: count(*) OVER equal_texts,
    kept: row_number() OVER (equal_texts ORDER BY doc_id NULLS LAST) = 1,
    text_sha256: sha256(text)
FROM normalised
WINDOW equal_texts AS (PARTITION BY text)
