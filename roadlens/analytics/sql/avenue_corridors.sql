-- uses: segment_analytics
WITH RECURSIVE ends AS (
    SELECT cod_detector, upper(regexp_replace(avenida, edge_space, '', 'g')) AS avenue,
        upper(regexp_replace(unnest([int_anterior, int_siguiente]), edge_space, '', 'g')) AS street
    FROM segment_analytics, constants
), links AS (
    SELECT a.cod_detector AS source, b.cod_detector AS target
    FROM ends AS a JOIN ends AS b USING (avenue, street)
    WHERE avenue <> '' AND street <> ''
), reach AS (
    SELECT cod_detector, cod_detector AS reached FROM segment_analytics
    UNION
    SELECT cod_detector, target FROM reach JOIN links ON source = reached
)
SELECT cod_detector, corridor_id, count(*) OVER corridor AS corridor_detectors,
    (sum(volumen_total) OVER corridor)::BIGINT AS corridor_volume,
    (sum(cantidad_siniestros) OVER corridor)::BIGINT AS corridor_injuries
FROM (SELECT cod_detector, min(reached) AS corridor_id FROM reach GROUP BY ALL)
JOIN segment_analytics USING (cod_detector)
WINDOW corridor AS (PARTITION BY corridor_id)
