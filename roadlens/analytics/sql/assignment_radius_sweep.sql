-- uses: segment_traffic, closest_detectors
WITH measured AS (
    SELECT radius_m::BIGINT AS radius_m, cod_detector,
        (SELECT coalesce(sum(injuries), 0)::BIGINT FROM closest_detectors AS c
         WHERE c.cod_detector = t.cod_detector AND metres <= r.radius_m) AS cantidad_siniestros,
        volumen_total / coalesce(nullif(max(volumen_total) OVER (), 0), 1) AS v
    FROM segment_traffic AS t, (VALUES (100), (250), (500), (1000)) AS r(radius_m)
), exposed AS (
    SELECT *, cantidad_siniestros / coalesce(nullif(v + 0.001, 0), 1) AS raw FROM measured
)
SELECT radius_m, cod_detector, cantidad_siniestros,
    100 * raw / coalesce(nullif(max(raw) OVER (PARTITION BY radius_m), 0), 1) AS indice_riesgo
FROM exposed
