-- uses: ingested_rows
SELECT archivo, kept['fecha'] AS fecha, kept['edad']::BIGINT AS edad, kept['rol'] AS rol,
    kept['calle'] AS calle, kept['zona'] AS zona, kept['tipo_resultado'] AS tipo_resultado,
    kept['tipo_siniestro'] AS tipo_siniestro, kept['usa_cinturon'] AS usa_cinturon,
    kept['usa_casco'] AS usa_casco, kept['dia_semana'] AS dia_semana, kept['sexo'] AS sexo,
    kept['hora'] AS hora, kept['departamento'] AS departamento, kept['localidad'] AS localidad,
    kept['novedad']::BIGINT AS novedad, kept['tipo_vehiculo'] AS tipo_vehiculo,
    kept['fixed'] AS fixed, kept['x']::DOUBLE AS x, kept['y']::DOUBLE AS y
FROM ingested_rows
WHERE feed = 'injuries'
