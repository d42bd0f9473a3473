-- Each dataset's wanted period as two dates.
SELECT dataset_key,
    CASE WHEN opening LIKE '0000%' THEN NULL
        WHEN opening SIMILAR TO '\d{4}' THEN make_date(opening::INT, 1, 1)
        WHEN opening SIMILAR TO '\d{4}-\d\d' THEN try_cast(opening || '-01' AS DATE)
    END AS window_start,
    CASE WHEN closing LIKE '0000%' THEN NULL
        WHEN closing SIMILAR TO '\d{4}' THEN make_date(closing::INT, 1, 1)
        WHEN closing SIMILAR TO '\d{4}-\d\d' THEN last_day(try_cast(closing || '-01' AS DATE))
    END AS window_end
FROM (
    SELECT dataset_key, coalesce(date_window['start'], '1900-01') AS opening,
        coalesce(date_window['end'], '2100-12') AS closing
    FROM catalog_datasets
)
