-- uses: sensor_rows
SELECT feed, archivo, periodo, cod_detector, id_carril, fecha, hora, minuto, reading_time,
    dsc_avenida, dsc_int_anterior, dsc_int_siguiente, latitud, longitud,
    velocidad, volume, volumen_hora
FROM sensor_rows
WHERE feed <> 'reissue'
