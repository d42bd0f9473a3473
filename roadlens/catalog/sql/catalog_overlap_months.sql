-- uses: catalog_resource_overlaps
SELECT dataset_a, dataset_b, strftime(overlap_start, '%Y-%m') AS start_month,
    strftime(overlap_end, '%Y-%m') AS end_month, count(*) AS resource_pairs
FROM catalog_resource_overlaps
GROUP BY ALL
