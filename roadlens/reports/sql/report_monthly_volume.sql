-- uses: temporal_profile
SELECT mes, sum(volumen_total)::BIGINT AS volume,
    row_number() OVER (ORDER BY volume DESC, mes) AS position
FROM temporal_profile
GROUP BY mes
