-- uses: stripped_injuries
WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM stripped_injuries)
        UNPIVOT INCLUDE NULLS (bad_value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, if(bad_value IS NULL, 'missing', 'undeclared') AS problem, bad_value,
    count(*) AS row_count
FROM cells
WHERE CASE
    WHEN bad_value IS NULL THEN column_name IN (
        'fecha', 'rol', 'calle', 'tipo_resultado', 'tipo_siniestro', 'dia_semana', 'hora',
        'departamento', 'novedad', 'x', 'y')
    WHEN column_name = 'rol' THEN bad_value NOT IN ('PASAJERO', 'CONDUCTOR', 'PEATON')
    WHEN column_name = 'zona' THEN bad_value NOT IN ('URBANA', 'SUBURBANA', 'RURAL')
    WHEN column_name = 'tipo_resultado' THEN bad_value NOT IN (
        'HERIDO LEVE', 'HERIDO GRAVE', 'FALLECIDO EN CENTRO DE ASISTENCIA', 'FALLECIDO EN EN LUGAR')
    WHEN column_name = 'tipo_vehiculo' THEN bad_value NOT IN (
        'AUTO', 'MOTO', 'CAMION', 'BICICLETA', 'OMNIBUS', 'OTRO')
END
GROUP BY ALL
