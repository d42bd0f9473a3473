-- uses: kept_speeds, kept_counts
SELECT periodo, cod_detector, id_carril, reading_time, velocidad, volume, volumen_hora
FROM kept_speeds LEFT JOIN kept_counts USING (periodo, fecha, hora, minuto, cod_detector, id_carril)
WHERE periodo IS NOT NULL AND cod_detector IS NOT NULL AND id_carril IS NOT NULL
    AND reading_time IS NOT NULL
