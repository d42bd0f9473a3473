-- uses: conform_sensor_feeds
SELECT cod_detector, date_trunc('hour', reading_time) AS hour_start, count(*) AS readings,
    count(DISTINCT id_carril) AS lanes, avg(speed) AS velocidad_media, min(speed) AS min_speed,
    max(speed) AS max_speed
FROM (
    SELECT cod_detector, id_carril, reading_time, min(velocidad) AS speed
    FROM conform_sensor_feeds WHERE feed = 'speed' GROUP BY ALL
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
