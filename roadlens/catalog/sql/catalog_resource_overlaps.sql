-- uses: catalog_periods
WITH configured AS (FROM catalog_periods JOIN catalog_datasets USING (dataset_key))
SELECT a.dataset_key AS dataset_a, b.dataset_key AS dataset_b, a.name AS name_a, b.name AS name_b,
    greatest(a.period_start, b.period_start) AS overlap_start,
    least(a.period_end, b.period_end) AS overlap_end
FROM configured AS a JOIN configured AS b USING (config_id)
WHERE dataset_a < dataset_b AND overlap_start <= overlap_end
