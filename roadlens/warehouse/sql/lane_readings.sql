-- The reading fact with dates and codes in place of ids.
-- uses: kept_speeds, kept_counts, feed_period_pairing
SELECT periodo, fecha, cod_detector, id_carril, velocidad, volume, volumen_hora,
    CASE WHEN s.hora BETWEEN 0 AND 23 AND s.minuto BETWEEN 0 AND 59
        THEN make_time(s.hora, s.minuto, 0) END AS clock,
    hour(clock) AS hora
FROM kept_speeds AS s
LEFT JOIN kept_counts USING (periodo, fecha, hora, minuto, cod_detector, id_carril)
WHERE periodo IN (SELECT periodo FROM feed_period_pairing WHERE paired)
