-- uses: conform_sensor_feeds
WITH reported AS (
    SELECT cod_detector, fecha, dsc_avenida AS avenida, latitud, longitud, count(*) AS n
    FROM conform_sensor_feeds
    GROUP BY ALL
), daily AS (
    SELECT DISTINCT ON (cod_detector, fecha) * FROM reported
    WHERE COLUMNS(*) IS NOT NULL
    ORDER BY n DESC, avenida, latitud, longitud
), changes AS (
    SELECT * FROM daily
    QUALIFY (avenida, latitud, longitud) IS DISTINCT FROM
        lag((avenida, latitud, longitud)) OVER (PARTITION BY cod_detector ORDER BY fecha)
)
SELECT cod_detector, row_number() OVER by_date AS version_no, avenida, latitud, longitud,
    fecha AS valid_from, lead(fecha) OVER by_date AS valid_to
FROM changes
WINDOW by_date AS (PARTITION BY cod_detector ORDER BY fecha)
