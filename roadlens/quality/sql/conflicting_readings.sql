-- uses: conform_sensor_feeds
SELECT feed, cod_detector, id_carril, reading_time, count(*) AS row_count,
    count(DISTINCT measure) AS distinct_values, min(measure) AS min_value, max(measure) AS max_value
FROM (
    SELECT feed, cod_detector, id_carril, reading_time,
        if(feed = 'speed', velocidad, volume) AS measure
    FROM conform_sensor_feeds
)
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
HAVING distinct_values > 1
