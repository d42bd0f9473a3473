-- uses: wanted_resources
SELECT w.*,
    CASE
        WHEN l.file_name IS NULL THEN 'new'
        WHEN r.url IS NULL THEN 'unchecked'
        WHEN r.size_bytes NOT IN (0, l.size_bytes) THEN 'size_changed'
        WHEN r.etag <> '' AND regexp_replace(l.etag, edge_space, '', 'g') NOT IN ('', r.etag)
            THEN 'etag_changed'
        ELSE 'unchanged'
    END AS status,
    status IN ('new', 'size_changed', 'etag_changed') AS download
FROM wanted_resources AS w
LEFT JOIN local_files AS l USING (dataset_key, file_name)
LEFT JOIN remote_files AS r USING (url), constants
