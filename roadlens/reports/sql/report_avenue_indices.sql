-- uses: reliable_segments
SELECT avenida, sum(indice_eficiencia) AS efficiency, sum(indice_riesgo) AS risk
FROM reliable_segments
GROUP BY ALL
