-- uses: temporal_profile
SELECT hora, dia_semana, sum(volumen_total)::BIGINT AS volume,
    row_number() OVER (ORDER BY volume DESC, hora, dia_semana) AS position
FROM temporal_profile
GROUP BY hora, dia_semana
