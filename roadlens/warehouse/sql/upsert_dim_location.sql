-- uses: build_dim_location
WITH first_load AS (
    SELECT coalesce(string_agg(part, ' / ' ORDER BY part), '') AS descripcion, latitud, longitud,
        min(kind) AS tipo
    FROM described_places
    WHERE first_used < DATE '2022-07-01'
    GROUP BY latitud, longitud
)
SELECT
    row_number() OVER (
        ORDER BY f.tipo IS NULL, coalesce(f.descripcion, u.descripcion),
            u.latitud NULLS FIRST, u.longitud NULLS FIRST
    ) AS id,
    u.* EXCLUDE (id),
    CASE WHEN f.tipo IS NULL THEN 'inserted'
        WHEN f.descripcion <> u.descripcion OR f.tipo <> u.tipo THEN 'updated'
        ELSE 'unchanged' END AS action
FROM build_dim_location AS u
LEFT JOIN first_load AS f
    ON f.latitud IS NOT DISTINCT FROM u.latitud AND f.longitud IS NOT DISTINCT FROM u.longitud
