-- The rows of the injury fact, with date, hour and position in place of ids.
-- uses: conform_injuries
SELECT fecha, hora, edad, x, y, latitud, longitud,
    regexp_replace(COLUMNS('^(sexo|tipo_.*|usa_.*)'), edge_space, '', 'g') AS '\0'
FROM (
    SELECT DISTINCT archivo, fecha, hora, tipo_resultado, tipo_siniestro, usa_cinturon, usa_casco,
        edad, sexo, x, y, latitud, longitud
    FROM conform_injuries
    WHERE latitud IS NOT NULL
), constants
