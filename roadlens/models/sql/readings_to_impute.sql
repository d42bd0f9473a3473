-- The rows of the volume imputation, with the detector's mean as the estimate to beat.
-- uses: stream_minute_readings
SELECT periodo, cod_detector, id_carril, reading_time,
    coalesce(volume >= 0 AND day(reading_time) % 5 = 0, false) AS held_out, volume,
    avg(volume) FILTER (volume >= 0 AND NOT held_out) OVER (PARTITION BY cod_detector) AS naive
FROM stream_minute_readings
QUALIFY naive IS NOT NULL AND (held_out OR volume IS NULL OR volume < 0)
