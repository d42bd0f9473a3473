-- Every detector with its mean speed and total volume.
-- uses: build_dim_detector, lane_readings
SELECT id, codigo AS cod_detector, avenida, int_anterior, int_siguiente,
    coalesce(latitud, 0) AS latitud, coalesce(longitud, 0) AS longitud,
    coalesce(avg(velocidad), 0) AS velocidad_media,
    coalesce(sum(volume), 0)::BIGINT AS volumen_total
FROM build_dim_detector LEFT JOIN lane_readings AS r ON r.cod_detector = codigo
GROUP BY ALL
