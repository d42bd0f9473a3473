-- uses: constants, crash_degrees
WITH cleaned AS (
    SELECT archivo, edad, novedad,
        CASE
            WHEN contains(c.fecha, '0000') THEN NULL
            WHEN c.fecha SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(c.fecha, '%Y-%m-%d')
            WHEN c.fecha SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(c.fecha, '%d/%m/%Y')
        END::DATE AS fecha,
        CASE
            WHEN split_part(c.hora, ':', 1) SIMILAR TO '[+-]?\d{1,9}'
                THEN split_part(c.hora, ':', 1)::BIGINT
            WHEN contains(c.hora, ':') THEN NULL
            ELSE 0
        END AS hora,
        list_filter(
            [COLUMNS('^(rol|calle|zona|tipo_.*|usa_.*|dia_semana|sexo|departamento|localidad|fixed)')],
            lambda cell: NOT list_contains(null_words, cell)
        )[1] AS '\0',
        if(isfinite(x), x, NULL) AS x,
        if(isfinite(y), y, NULL) AS y
    FROM crash_injuries AS c, constants
)
SELECT archivo, fecha, edad, rol, calle, zona, tipo_resultado, tipo_siniestro, usa_cinturon,
    usa_casco, dia_semana, sexo, hora, departamento, localidad, novedad, tipo_vehiculo, fixed,
    x, y, latitud, longitud
FROM cleaned LEFT JOIN crash_degrees USING (x, y)
