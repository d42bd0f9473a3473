-- uses: catalog_resource_overlaps, catalog_coverage
WITH spans AS (
    FROM catalog_coverage JOIN catalog_datasets USING (dataset_key) WHERE dated_resources > 0
), pairs AS (
    SELECT config_id, a.dataset_key AS dataset_a, b.dataset_key AS dataset_b,
        greatest(a.first_day, b.first_day) AS opening, least(a.last_day, b.last_day) AS closing
    FROM spans AS a JOIN spans AS b USING (config_id)
    WHERE dataset_a < dataset_b
)
SELECT config_id, dataset_a, dataset_b, count(name_a) AS overlapping_pairs,
    CASE WHEN overlapping_pairs > 0 THEN 'resources_overlap'
        WHEN opening <= closing THEN 'spans_meet' ELSE 'disjoint' END AS verdict,
    CASE WHEN verdict = 'spans_meet' THEN strftime(opening, '%Y-%m') END AS meet_start,
    CASE WHEN verdict = 'spans_meet' THEN strftime(closing, '%Y-%m') END AS meet_end
FROM pairs LEFT JOIN catalog_resource_overlaps USING (dataset_a, dataset_b)
GROUP BY config_id, dataset_a, dataset_b, opening, closing
