-- uses: lane_readings, build_dim_date, build_dim_detector
SELECT f.id AS fecha_id, d.id AS detector_id, clock::VARCHAR AS hora, id_carril,
    velocidad, volume, volumen_hora, periodo
FROM lane_readings
LEFT JOIN build_dim_date AS f USING (fecha)
LEFT JOIN build_dim_detector AS d ON codigo = cod_detector
