-- uses: conform_sensor_feeds
SELECT row_number() OVER (ORDER BY codigo) AS id, *
FROM (
    SELECT DISTINCT ON (cod_detector) cod_detector AS codigo, dsc_avenida AS avenida,
        dsc_int_anterior AS int_anterior, dsc_int_siguiente AS int_siguiente, latitud, longitud
    FROM conform_sensor_feeds
    WHERE cod_detector IS NOT NULL
    ORDER BY ALL NULLS LAST
)
