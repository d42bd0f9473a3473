-- The cleaned injury rows with white space stripped from the text that jobs compare.
-- uses: conform_injuries
SELECT archivo, fecha, hora, edad, novedad, x, y, latitud, calle, dia_semana, departamento,
    regexp_replace(COLUMNS('^(rol|zona|sexo|tipo_.*|usa_.*)'), edge_space, '', 'g') AS '\0'
FROM conform_injuries, constants
