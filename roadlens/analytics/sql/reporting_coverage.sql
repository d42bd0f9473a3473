-- The exact figures that the coverage sketches estimate.
-- uses: conform_sensor_feeds
SELECT feed, coalesce(strftime(fecha, '%Y-%m'), 'all') AS month_key, count(*) AS row_count,
    count(DISTINCT (cod_detector, id_carril, reading_time)) AS lane_minutes,
    count(DISTINCT (cod_detector, fecha)) AS detector_days,
    count(DISTINCT cod_detector) AS detectors
FROM conform_sensor_feeds
WHERE cod_detector IS NOT NULL AND id_carril IS NOT NULL AND reading_time IS NOT NULL
GROUP BY feed, ROLLUP (strftime(fecha, '%Y-%m'))
