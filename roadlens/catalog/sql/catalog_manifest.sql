WITH listed AS (
    SELECT dataset_key,
        CASE WHEN json_valid(response_json)
            THEN json_extract(response_json, '$.result.resources[*]') END AS resources
    FROM catalog_datasets JOIN catalog_responses USING (dataset_id)
), resources AS (
    SELECT dataset_key, resource_no, resource ->> 'name' AS name, resource ->> 'format' AS format,
        resource ->> 'url' AS url
    FROM (
        SELECT dataset_key, generate_subscripts(resources, 1) AS resource_no,
            unnest(resources) AS resource
        FROM listed
    )
)
SELECT *,
    regexp_replace(lower(coalesce(name, '')), '[^a-z0-9_-]', '_', 'g') || coalesce(
        '.' || regexp_extract_all(trim(lower(format), '.'), '[^\t-\r\x{85}\p{Z}]+')[-1],
        regexp_extract(
            regexp_replace(split_part(split_part(lower(url), '#', 1), '?', 1),
                           '^([a-z][a-z0-9+.-]*:)?(//[^/]*)?', ''),
            '\.[^.]*$'),
        ''
    ) AS file_name
FROM resources
