-- uses: build_fact_readings, build_fact_injuries
WITH traffic AS (
    SELECT id, fecha, count(fecha_id) AS readings, avg(velocidad) AS velocidad_media,
        coalesce(sum(volume), 0)::BIGINT AS volumen_total
    FROM build_dim_date LEFT JOIN build_fact_readings ON fecha_id = id
    GROUP BY ALL
)
SELECT fecha, lower(dayname(fecha)) AS dia_semana, readings, velocidad_media, volumen_total,
    count(fecha_id) AS injuries,
    CASE WHEN volumen_total > 0 THEN 1e6 * injuries / volumen_total END AS injuries_per_million
FROM traffic LEFT JOIN build_fact_injuries ON fecha_id = id
GROUP BY fecha, readings, velocidad_media, volumen_total
