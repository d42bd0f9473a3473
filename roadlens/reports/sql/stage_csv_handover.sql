-- uses: build_fact_injuries
SELECT id, nullif(descripcion, '') AS descripcion, latitud, longitud, tipo,
    coalesce(injuries, 0) AS injuries, first_date, last_date
FROM build_dim_location
LEFT JOIN (
    SELECT ubicacion_id, count(*) AS injuries, min(fecha) AS first_date, max(fecha) AS last_date
    FROM build_fact_injuries LEFT JOIN build_dim_date ON id = fecha_id
    GROUP BY ubicacion_id
) ON ubicacion_id = id
