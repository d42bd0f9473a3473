-- Every detector with a usable position against every one, itself included.
-- uses: build_dim_detector
WITH placed AS (
    FROM build_dim_detector
    WHERE abs(latitud) <= 90 AND abs(longitud) <= 180 AND (latitud <> 0 OR longitud <> 0)
)
SELECT a.codigo AS cod_a, b.codigo AS cod_b,
    2 * 6371000 * asin(least(1, sqrt(
        sin(radians(b.latitud - a.latitud) / 2) ** 2
        + cos(radians(a.latitud)) * cos(radians(b.latitud))
            * sin(radians(b.longitud - a.longitud) / 2) ** 2
    ))) AS distance_m,
    coalesce(a.avenida = b.avenida, false) AS same_avenue
FROM placed AS a, placed AS b
