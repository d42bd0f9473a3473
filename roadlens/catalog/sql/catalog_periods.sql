-- uses: catalog_manifest
WITH spotted AS (
    SELECT dataset_key, name,
        [make_date(hit[5:8]::INT, list_position(string_split(short, '|'), hit[1:3]), 1)
         FOR hit IN regexp_extract_all(lower(name), '(' || short || ')[-_ ]\d{4}')
         IF hit[5:8] <> '0000'] AS months,
        regexp_extract_all(name, '\d{4}')::INT[] AS years
    FROM (SELECT DISTINCT dataset_key, name FROM catalog_manifest),
        (SELECT 'ene|feb|mar|abr|may|jun|jul|ago|sep|oct|nov|dic' AS short)
)
SELECT dataset_key, name, list_min(months) AS period_start, list_max(months) AS period_end
FROM spotted WHERE len(months) IN (1, 2)
UNION ALL
SELECT dataset_key, name, make_date(list_min(years), 1, 1), make_date(list_max(years), 12, 31)
FROM spotted WHERE len(months) NOT IN (1, 2) AND list_min(years) > 0
