-- uses: wanted_resources
SELECT dataset_key, window_start, window_end, count(w.resource_no) AS files_inside,
    count(m.resource_no) - count(w.resource_no) AS files_outside
FROM dataset_windows
LEFT JOIN catalog_manifest AS m USING (dataset_key)
LEFT JOIN wanted_resources AS w USING (dataset_key, resource_no)
GROUP BY ALL
