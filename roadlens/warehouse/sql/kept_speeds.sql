-- The speed that each reading key keeps.
-- uses: conform_sensor_feeds
SELECT periodo, fecha, hora, minuto, cod_detector, id_carril, reading_time,
    min(velocidad) AS velocidad
FROM conform_sensor_feeds
WHERE feed = 'speed'
GROUP BY ALL
