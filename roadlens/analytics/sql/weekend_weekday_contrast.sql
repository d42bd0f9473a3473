-- uses: lane_readings, build_dim_detector
SELECT avenida, hora,
    avg(velocidad) FILTER (isodow(fecha) <= 5) AS weekday_speed,
    avg(velocidad) FILTER (isodow(fecha) > 5) AS weekend_speed,
    avg(volumen_hora) FILTER (isodow(fecha) <= 5) AS weekday_flow,
    avg(volumen_hora) FILTER (isodow(fecha) > 5) AS weekend_flow,
    weekend_speed - weekday_speed AS speed_difference,
    weekend_flow / nullif(weekday_flow, 0) AS flow_ratio
FROM lane_readings JOIN build_dim_detector ON codigo = cod_detector
WHERE fecha IS NOT NULL AND hora IS NOT NULL
GROUP BY avenida, hora
