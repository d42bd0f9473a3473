-- The count row that each reading key keeps.
-- uses: conform_sensor_feeds
SELECT DISTINCT ON (periodo, fecha, hora, minuto, cod_detector, id_carril)
    periodo, fecha, hora, minuto, cod_detector, id_carril, volume, volumen_hora
FROM conform_sensor_feeds
WHERE feed = 'counts'
ORDER BY volume NULLS LAST, volumen_hora NULLS LAST
