-- uses: catalog_periods
SELECT dataset_key, title, count(name) AS dated_resources, min(period_start) AS first_day,
    max(period_end) AS last_day
FROM catalog_datasets LEFT JOIN catalog_periods USING (dataset_key)
GROUP BY ALL
