-- uses: lane_readings, build_dim_detector
SELECT cod_detector, avenida, coalesce(latitud, 0) AS latitud, coalesce(longitud, 0) AS longitud,
    month(fecha) AS mes, lower(dayname(fecha)) AS dia_semana, coalesce(hora, 0) AS hora,
    coalesce(avg(velocidad), 0) AS velocidad_media,
    coalesce(sum(volume), 0)::BIGINT AS volumen_total
FROM lane_readings JOIN build_dim_detector ON codigo = cod_detector
WHERE fecha IS NOT NULL
GROUP BY 1, 2, 3, 4, 5, 6, 7
