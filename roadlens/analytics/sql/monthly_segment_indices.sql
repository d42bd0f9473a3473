-- uses: lane_readings, assigned_persons
WITH traffic AS (
    SELECT 100 * year(fecha) + month(fecha) AS periodo, cod_detector,
        avg(velocidad) AS speed, sum(volume) AS volume
    FROM lane_readings GROUP BY 1, 2
), hurt AS (
    SELECT 100 * year(fecha) + month(fecha) AS periodo, cod_detector, count(*) AS injuries
    FROM assigned_persons GROUP BY 1, 2
), measured AS (
    SELECT periodo, cod_detector, coalesce(speed, 0) AS velocidad_media,
        coalesce(volume, 0)::BIGINT AS volumen_total, coalesce(injuries, 0) AS cantidad_siniestros
    FROM (SELECT periodo FROM feed_period_pairing WHERE paired AND periodo > 100)
    CROSS JOIN (SELECT codigo AS cod_detector FROM build_dim_detector)
    LEFT JOIN traffic USING (periodo, cod_detector)
    LEFT JOIN hurt USING (periodo, cod_detector)
), scaled AS (
    SELECT *, volumen_total / coalesce(nullif(max(volumen_total) OVER monthly, 0), 1) AS v,
        velocidad_media / coalesce(nullif(max(velocidad_media) OVER monthly, 0), 1) AS s,
        cantidad_siniestros / coalesce(nullif(v + 0.001, 0), 1) AS raw
    FROM measured
    WINDOW monthly AS (PARTITION BY periodo)
)
SELECT * EXCLUDE (v, s, raw), 100 * v * s AS indice_eficiencia,
    100 * raw / coalesce(nullif(max(raw) OVER (PARTITION BY periodo), 0), 1) AS indice_riesgo
FROM scaled
