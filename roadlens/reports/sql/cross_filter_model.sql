-- uses: reliable_segments, temporal_profile, build_dim_street
-- uses: build_fact_readings, build_fact_injuries
WITH days AS (SELECT id FROM build_dim_date WHERE mes >= 10),
spots AS (SELECT id FROM build_dim_location WHERE tipo = 'calle_siniestro'),
sensors AS (SELECT id FROM reliable_segments),
codes AS (SELECT cod_detector FROM reliable_segments)
SELECT 'dim_fecha' AS table_name, count(*) AS total_rows,
    count(*) FILTER (id IN (FROM days)) AS visible_rows
FROM build_dim_date
UNION ALL SELECT 'dim_ubicacion', count(*), count(*) FILTER (id IN (FROM spots))
FROM build_dim_location
UNION ALL SELECT 'dim_calle', count(*), count(*) FILTER (ubicacion IN (FROM spots))
FROM build_dim_street
UNION ALL SELECT 'fact_medicion', count(*),
    count(*) FILTER (fecha_id IN (FROM days) AND detector_id IN (FROM sensors))
FROM build_fact_readings
UNION ALL SELECT 'fact_siniestros', count(*),
    count(*) FILTER (fecha_id IN (FROM days) AND ubicacion_id IN (FROM spots))
FROM build_fact_injuries
UNION ALL SELECT 'perfil_temporal', count(*), count(*) FILTER (cod_detector IN (FROM codes))
FROM temporal_profile
UNION ALL
SELECT unnest(['dim_detector', 'tramos_analitica', 'puntos_criticos', 'recomendacion_radares']),
    count(*), count(*) FILTER (id IN (FROM sensors))
FROM build_dim_detector
