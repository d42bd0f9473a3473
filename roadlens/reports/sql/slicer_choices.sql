-- uses: reliable_segments, critical_points_repeatable
SELECT categoria_peligrosidad, prioridad_radar, count(*) AS detectors,
    sum(r.cantidad_siniestros)::BIGINT AS injuries,
    min(r.volumen_total) AS min_volume, max(r.volumen_total) AS max_volume
FROM reliable_segments AS r JOIN critical_points_repeatable USING (cod_detector)
GROUP BY ALL
