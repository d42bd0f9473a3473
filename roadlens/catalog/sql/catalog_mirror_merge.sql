-- uses: catalog_download_plan
WITH winners AS (
    SELECT DISTINCT ON (dataset_key, file_name) dataset_key, file_name, size_bytes, etag
    FROM catalog_download_plan JOIN remote_files USING (url)
    WHERE download AND size_bytes > 0
    ORDER BY resource_no DESC
)
SELECT dataset_key, file_name, coalesce(w.size_bytes, l.size_bytes) AS size_bytes,
    if(w.etag <> '', w.etag, l.etag) AS etag,
    CASE WHEN l.file_name IS NULL THEN 'inserted' WHEN w.file_name IS NULL THEN 'kept'
        ELSE 'updated' END AS action
FROM local_files AS l FULL JOIN winners AS w USING (dataset_key, file_name)
