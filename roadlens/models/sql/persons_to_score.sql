-- The rows of the severity model, without their probability.
-- uses: stripped_injuries
SELECT DISTINCT novedad, fecha, hora, edad, sexo, rol, zona, tipo_vehiculo, tipo_siniestro,
    usa_cinturon, usa_casco, tipo_resultado <> 'HERIDO LEVE' AS severe
FROM stripped_injuries
WHERE fecha >= DATE '2022-10-01'
    AND (tipo_resultado IN ('HERIDO LEVE', 'HERIDO GRAVE') OR tipo_resultado LIKE 'FALLECIDO%')
