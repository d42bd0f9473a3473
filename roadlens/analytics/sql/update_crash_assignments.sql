-- Every site against every detector, once for the first load and once for the merged table.
-- uses: counted_persons, upsert_dim_detector
WITH sites AS (
    SELECT x, y, latitud, longitud, count(*) AS injuries,
        coalesce(min(fecha) < DATE '2022-07-01', false) AS is_early
    FROM counted_persons GROUP BY x, y, latitud, longitud
), first_load AS (
    SELECT DISTINCT ON (cod_detector) cod_detector AS codigo, latitud, longitud
    FROM conform_sensor_feeds
    WHERE cod_detector IS NOT NULL AND periodo <= 202206
    ORDER BY dsc_avenida, dsc_int_anterior, dsc_int_siguiente, latitud, longitud
), candidates AS (
    SELECT true AS is_first, codigo, coalesce(latitud, 0) AS lat, coalesce(longitud, 0) AS lon
    FROM first_load
    UNION ALL
    SELECT false, codigo, coalesce(latitud, 0), coalesce(longitud, 0) FROM upsert_dim_detector
), distances AS (
    SELECT x, y, is_first, codigo,
        2 * 6371000 * asin(least(1, sqrt(abs(
            sin(radians(lat - latitud) / 2) ** 2
            + cos(radians(lat)) * cos(radians(latitud)) * sin(radians(lon - longitud) / 2) ** 2
        )))) AS metres
    FROM sites, candidates
    WHERE is_early OR NOT is_first
), chosen AS (
    SELECT x, y, first(codigo ORDER BY metres, codigo) FILTER (is_first) AS previous_code,
        first(codigo ORDER BY metres, codigo) FILTER (NOT is_first) AS cod_detector_asignado
    FROM distances WHERE metres <= 500 GROUP BY x, y
)
SELECT x, y, injuries, previous_code, cod_detector_asignado,
    CASE WHEN NOT is_early THEN 'inserted'
        WHEN previous_code IS DISTINCT FROM cod_detector_asignado THEN 'reassigned'
        ELSE 'unchanged' END AS action
FROM sites LEFT JOIN chosen USING (x, y)
