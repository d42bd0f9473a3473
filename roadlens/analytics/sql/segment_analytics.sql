-- uses: segment_traffic, assigned_persons
WITH scaled AS (
    SELECT *,
        (SELECT count(*) FROM assigned_persons AS p WHERE p.cod_detector = t.cod_detector)
            AS cantidad_siniestros,
        volumen_total / coalesce(nullif(max(volumen_total) OVER (), 0), 1) AS v,
        velocidad_media / coalesce(nullif(max(velocidad_media) OVER (), 0), 1) AS s
    FROM segment_traffic AS t
), exposed AS (
    SELECT *, cantidad_siniestros / coalesce(nullif(v + 0.001, 0), 1) AS raw FROM scaled
)
SELECT * EXCLUDE (v, s, raw), 100 * v * s AS indice_eficiencia,
    100 * raw / coalesce(nullif(max(raw) OVER (), 0), 1) AS indice_riesgo
FROM exposed
