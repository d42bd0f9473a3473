-- uses: lane_readings, assigned_persons
SELECT c.cod_detector, c.fecha, c.hora, injuries,
    count(*) FILTER (r.fecha = c.fecha) AS readings,
    avg(velocidad) FILTER (r.fecha = c.fecha) AS velocidad_media,
    (sum(volume) FILTER (r.fecha = c.fecha))::BIGINT AS volumen_total,
    avg(velocidad) AS usual_speed
FROM (
    SELECT cod_detector, fecha, hora, count(*) AS injuries FROM assigned_persons
    WHERE fecha IS NOT NULL AND hora BETWEEN 0 AND 23 GROUP BY ALL
) AS c
LEFT JOIN lane_readings AS r
    ON r.cod_detector = c.cod_detector AND r.hora = c.hora AND isodow(r.fecha) = isodow(c.fecha)
GROUP BY c.cod_detector, c.fecha, c.hora, injuries
