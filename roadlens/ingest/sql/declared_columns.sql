-- The columns of each feed's files, with their types.
WITH sensor AS (
    SELECT ['cod_detector', 'id_carril', 'fecha', 'hora', 'dsc_avenida', 'dsc_int_anterior',
            'dsc_int_siguiente', 'latitud', 'longitud'] AS shared
), declared(folder, feed, column_name) AS (
    SELECT 'velocidad_promedio', 'speed', unnest(shared || ['velocidad']) FROM sensor
    UNION ALL
    SELECT 'conteo_vehicular', 'counts', unnest(shared || ['volume', 'volumen_hora']) FROM sensor
    UNION ALL
    SELECT 'lesionados_en_siniestros', 'injuries', unnest([
        'fecha', 'edad', 'rol', 'calle', 'zona', 'tipo_resultado', 'tipo_siniestro', 'usa_cinturon',
        'usa_casco', 'dia_semana', 'sexo', 'hora', 'departamento', 'localidad', 'novedad',
        'tipo_vehiculo', 'fixed', 'x', 'y'])
)
SELECT *,
    CASE WHEN column_name IN ('cod_detector', 'id_carril', 'volume', 'edad', 'novedad') THEN 'integer'
        WHEN column_name IN ('latitud', 'longitud', 'velocidad', 'volumen_hora', 'x', 'y')
            THEN 'decimal'
        ELSE 'text' END AS kind
FROM declared
