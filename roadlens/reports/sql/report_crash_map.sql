-- uses: reliable_segments
SELECT latitud, longitud, sum(cantidad_siniestros)::BIGINT AS crashes, sum(indice_riesgo) AS risk
FROM reliable_segments
GROUP BY ALL
