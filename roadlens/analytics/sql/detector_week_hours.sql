-- The temporal profile folded over its months.
-- uses: temporal_profile
SELECT cod_detector, dia_semana, hora, avg(velocidad_media) AS speed,
    sum(volumen_total)::BIGINT AS volume
FROM temporal_profile
GROUP BY ALL
