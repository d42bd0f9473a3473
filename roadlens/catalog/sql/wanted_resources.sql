-- The resources that their file names date inside their dataset's window.
-- uses: constants, catalog_manifest, dataset_windows
SELECT dataset_key, resource_no, file_name, url
FROM catalog_manifest JOIN dataset_windows USING (dataset_key), constants
WHERE make_date(
    nullif(regexp_extract_all(file_name, '\d{4}')[-1]::INT, 0),
    coalesce(list_position([regexp_matches(file_name, word) FOR word IN month_words], true), 1),
    1
) BETWEEN window_start AND window_end
