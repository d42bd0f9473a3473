-- uses: critical_points_repeatable
SELECT categoria_peligrosidad, count(*) AS detectors, count(*) / sum(count(*)) OVER () AS share,
    row_number() OVER (ORDER BY detectors DESC, categoria_peligrosidad) AS position
FROM critical_points_repeatable
WHERE volumen_total >= 836344
GROUP BY categoria_peligrosidad
