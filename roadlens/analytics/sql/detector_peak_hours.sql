-- uses: detector_week_hours
SELECT cod_detector, dia_semana, hora AS peak_hour, volume AS peak_volume,
    (sum(volume) OVER (PARTITION BY cod_detector, dia_semana))::BIGINT AS day_volume,
    CASE WHEN day_volume > 0 THEN volume / day_volume END AS peak_share, speed AS peak_speed
FROM detector_week_hours
QUALIFY row_number() OVER (PARTITION BY cod_detector, dia_semana ORDER BY volume DESC, hora) = 1
