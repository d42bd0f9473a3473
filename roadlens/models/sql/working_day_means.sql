-- Each detector's mean volume in every hour of a working day.
-- uses: lane_readings
SELECT cod_detector, hora, avg(volume) AS mean_volume
FROM lane_readings
WHERE isodow(fecha) <= 5 AND cod_detector IS NOT NULL AND hora IS NOT NULL AND volume >= 0
GROUP BY ALL
