-- uses: closest_detectors, build_fact_injuries
SELECT ubicacion_id, f.injuries, cod_detector AS cod_detector_asignado,
    metres AS distancia_a_detector_m
FROM (SELECT ubicacion_id, count(*) AS injuries FROM build_fact_injuries GROUP BY ALL) AS f
JOIN build_dim_location AS u ON u.id = ubicacion_id
LEFT JOIN (FROM closest_detectors WHERE metres <= 500) USING (latitud, longitud)
