-- Every crash position against every detector.
-- uses: counted_persons, build_dim_detector
WITH sites AS (
    SELECT latitud, longitud, count(*) AS injuries FROM counted_persons GROUP BY ALL
), detectors AS (
    SELECT codigo, coalesce(latitud, 0) AS lat, coalesce(longitud, 0) AS lon FROM build_dim_detector
)
SELECT latitud, longitud, injuries, codigo AS cod_detector,
    2 * 6371000 * asin(least(1, sqrt(abs(
        sin(radians(lat - latitud) / 2) ** 2
        + cos(radians(lat)) * cos(radians(latitud)) * sin(radians(lon - longitud) / 2) ** 2
    )))) AS metres
FROM sites, detectors
