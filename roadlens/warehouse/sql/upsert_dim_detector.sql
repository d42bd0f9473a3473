-- uses: conform_sensor_feeds
WITH chosen AS (
    SELECT DISTINCT ON (is_early, codigo) coalesce(periodo <= 202206, false) AS is_early,
        cod_detector AS codigo,
        {avenida: dsc_avenida, int_anterior: dsc_int_anterior, int_siguiente: dsc_int_siguiente,
         latitud: latitud, longitud: longitud} AS site
    FROM conform_sensor_feeds
    WHERE cod_detector IS NOT NULL
    ORDER BY dsc_avenida, dsc_int_anterior, dsc_int_siguiente, latitud, longitud
), merged AS (
    SELECT codigo, any_value(site) FILTER (is_early) AS earlier,
        coalesce(any_value(site) FILTER (NOT is_early), earlier) AS latest
    FROM chosen
    GROUP BY codigo
)
SELECT row_number() OVER (ORDER BY earlier IS NULL, codigo) AS id, codigo, latest.*,
    CASE WHEN earlier IS NULL THEN 'inserted'
        WHEN earlier IS DISTINCT FROM latest THEN 'updated' ELSE 'unchanged' END AS action
FROM merged
