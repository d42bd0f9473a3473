-- uses: nearest_detector
SELECT ubicacion_id, n.injuries, cod_detector AS nearest_code, metres AS distance_m,
    row_number() OVER (ORDER BY n.injuries DESC, ubicacion_id) AS position
FROM nearest_detector AS n
JOIN build_dim_location AS u ON u.id = ubicacion_id
LEFT JOIN closest_detectors USING (latitud, longitud)
WHERE cod_detector_asignado IS NULL
