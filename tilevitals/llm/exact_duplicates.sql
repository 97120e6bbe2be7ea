WITH hashed AS (
    SELECT doc_id,
        sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
    FROM documents
)
SELECT doc_id, max(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
    row_number() OVER (equal ORDER BY doc_id DESC NULLS LAST) = 1 AS kept, text_sha256
FROM hashed
WINDOW equal AS (PARTITION BY text_sha256)
