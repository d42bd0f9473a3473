-- uses: sensor_rows
SELECT feed, archivo,
    CASE
        WHEN cod_detector IS NULL THEN 'no_detector'
        WHEN id_carril IS NULL THEN 'no_lane'
        WHEN fecha IS NULL THEN 'bad_date'
        WHEN reading_time IS NULL OR clock_cell IS NULL
            OR clock_cell NOT SIMILAR TO '(?s)[+-]?\d{1,9}(:.*)?' THEN 'bad_time'
        WHEN latitud IS NULL OR longitud IS NULL OR abs(latitud) > 90 OR abs(longitud) > 180
            OR (latitud = 0 AND longitud = 0) THEN 'bad_position'
        WHEN if(feed = 'speed', velocidad, volume) IS NULL THEN 'no_measure'
        WHEN if(feed = 'speed', velocidad, volume) < 0 THEN 'negative_measure'
        ELSE 'ok'
    END AS verdict,
    count(*) AS row_count
FROM sensor_rows
WHERE feed <> 'reissue'
GROUP BY ALL
