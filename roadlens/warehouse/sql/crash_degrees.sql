-- Each crash position in degrees: Krüger's series to the conformal sphere, then the exact relation
-- between conformal and geographic latitude, solved by iteration.
WITH RECURSIVE scaled AS (
    SELECT x, y,
        1 / (2 * 298.257223563e0 - 1) AS n,
        2 * sqrt(n) / (1 + n) AS e,
        0.9996e0 * 6378137 / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64) AS radius,
        (y - 1e7) / radius AS xi,
        (x - 5e5) / radius AS eta,
        [n / 2 - 2 * n ** 2 / 3 + 37 * n ** 3 / 96 - n ** 4 / 360,
         n ** 2 / 48 + n ** 3 / 15 - 437 * n ** 4 / 1440,
         17 * n ** 3 / 480 - 37 * n ** 4 / 840,
         4397 * n ** 4 / 161280] AS beta
    FROM (SELECT DISTINCT x, y FROM crash_injuries WHERE x BETWEEN 0 AND 1e6 AND y BETWEEN 0 AND 1e7)
), sphere AS (
    SELECT x, y, e,
        xi - list_sum([beta[j] * sin(2 * j * xi) * cosh(2 * j * eta) FOR j IN range(1, 5)]) AS u,
        eta - list_sum([beta[j] * cos(2 * j * xi) * sinh(2 * j * eta) FOR j IN range(1, 5)]) AS v
    FROM scaled
), solved AS (
    SELECT x, y, e, -57 + degrees(atan2(sinh(v), cos(u))) AS lon,
        asinh(tan(atan2(sin(u), sqrt(sinh(v) ** 2 + cos(u) ** 2)))) AS isometric,
        0e0 AS lat, 0 AS step
    FROM sphere
    UNION ALL
    SELECT x, y, e, lon, isometric, atan(sinh(isometric + e * atanh(e * sin(lat)))), step + 1
    FROM solved WHERE step < 9
)
SELECT x, y, degrees(lat) AS latitud, if(lon < -180, lon + 360, lon) AS longitud
FROM solved
WHERE step = 9
