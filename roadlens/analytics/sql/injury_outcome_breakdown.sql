-- uses: counted_persons
SELECT attribute, attribute_value, tipo_resultado, count(*) AS injuries,
    count(*) / sum(count(*)) OVER (PARTITION BY attribute, attribute_value) AS share
FROM (
    SELECT tipo_resultado,
        unnest(['tipo_siniestro', 'usa_cinturon', 'usa_casco', 'sexo', 'edad']) AS attribute,
        unnest([tipo_siniestro, usa_cinturon, usa_casco, sexo,
                CASE WHEN edad BETWEEN 0 AND 119
                    THEN (edad // 10 * 10) || '-' || (edad // 10 * 10 + 9) END]) AS attribute_value
    FROM counted_persons
)
GROUP BY attribute, attribute_value, tipo_resultado
