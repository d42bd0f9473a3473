-- uses: stripped_injuries
SELECT novedad, min(fecha) AS fecha,
    first(x ORDER BY x, y) FILTER (latitud IS NOT NULL) AS x,
    first(y ORDER BY x, y) FILTER (latitud IS NOT NULL) AS y,
    min(nullif(tipo_siniestro, '')) AS tipo_siniestro,
    count(DISTINCT person) AS persons,
    count(DISTINCT person) FILTER (tipo_resultado = 'HERIDO GRAVE') AS serious,
    count(DISTINCT person) FILTER (tipo_resultado LIKE 'FALLECIDO%') AS fatal
FROM (SELECT *, (edad, sexo, rol, tipo_vehiculo, tipo_resultado) AS person FROM stripped_injuries)
WHERE novedad IS NOT NULL
GROUP BY novedad
