-- uses: conform_sensor_feeds
SELECT cod_detector,
    lag(reading_time) OVER (PARTITION BY cod_detector ORDER BY reading_time) AS last_heard,
    reading_time AS heard_again, date_diff('minute', last_heard, heard_again) AS silent_minutes
FROM conform_sensor_feeds
WHERE feed = 'counts' AND cod_detector IS NOT NULL AND reading_time IS NOT NULL
QUALIFY silent_minutes > 120
