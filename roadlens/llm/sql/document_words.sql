SELECT doc_id, source,
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        AS lowered,
    regexp_extract_all(lowered, '[^\x20\x09-\x0D]+') AS words
FROM documents
