-- uses: critical_points_repeatable
SELECT categoria_peligrosidad, latitud, longitud, avg(indice_riesgo) AS risk, min(avenida) AS avenida
FROM critical_points_repeatable
WHERE volumen_total >= 836344
GROUP BY ALL
