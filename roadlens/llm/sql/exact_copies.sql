-- uses: document_words
SELECT doc_id, max(doc_id) OVER equal_texts AS keep_id, count(*) OVER equal_texts AS group_size,
    doc_id = keep_id AS kept, sha256(lowered) AS text_sha256
FROM document_words
WINDOW equal_texts AS (PARTITION BY lowered)
