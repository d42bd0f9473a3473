-- uses: segment_traffic
SELECT cod_detector, fecha, count(*) AS readings, coalesce(avg(velocidad), 0) AS velocidad_media,
    coalesce(sum(volume), 0)::BIGINT AS volumen_total
FROM lane_readings
SEMI JOIN (FROM segment_traffic WHERE volumen_total >= 836344) USING (cod_detector)
GROUP BY ALL
