-- Each distinct description of a point, with the first date on which it was used.
-- uses: conform_sensor_feeds, conform_injuries
SELECT dsc_avenida AS part, latitud, longitud, 'avenida' AS kind, min(fecha) AS first_used
FROM conform_sensor_feeds GROUP BY ALL
UNION ALL
SELECT calle, latitud, longitud, 'calle_siniestro', min(fecha) FROM conform_injuries GROUP BY ALL
