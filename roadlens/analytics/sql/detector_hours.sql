-- Each detector's speed and volume per clock hour.
-- uses: lane_readings
SELECT cod_detector, fecha + to_hours(hora) AS hour_start, avg(velocidad) AS velocidad_media,
    sum(volume) AS volume
FROM lane_readings
WHERE cod_detector IS NOT NULL AND hour_start IS NOT NULL AND velocidad >= 0
GROUP BY ALL
