-- uses: counted_persons, build_dim_date, build_dim_location
SELECT f.id AS fecha_id, u.id AS ubicacion_id, tipo_resultado, tipo_siniestro, usa_cinturon,
    usa_casco, edad, sexo
FROM counted_persons
LEFT JOIN build_dim_date AS f USING (fecha)
JOIN build_dim_location AS u USING (latitud, longitud)
