-- uses: ingested_rows
SELECT feed, archivo, kept['cod_detector']::BIGINT AS cod_detector,
    kept['id_carril']::BIGINT AS id_carril, kept['fecha'] AS fecha, kept['hora'] AS hora,
    kept['dsc_avenida'] AS dsc_avenida, kept['dsc_int_anterior'] AS dsc_int_anterior,
    kept['dsc_int_siguiente'] AS dsc_int_siguiente, kept['latitud']::DOUBLE AS latitud,
    kept['longitud']::DOUBLE AS longitud, kept['velocidad']::DOUBLE AS velocidad,
    kept['volume']::BIGINT AS volume, kept['volumen_hora']::DOUBLE AS volumen_hora
FROM ingested_rows
WHERE feed <> 'injuries'
