-- uses: reliable_segments
SELECT cod_detector, prioridad_radar, latitud, longitud, avg(score_radar) AS score
FROM reliable_segments
GROUP BY ALL
