-- uses: conform_sensor_feeds, conform_injuries
SELECT row_number() OVER (ORDER BY fecha) AS id, fecha,
    year(fecha) AS anio, month(fecha) AS mes, day(fecha) AS dia
FROM (SELECT fecha FROM conform_sensor_feeds UNION SELECT fecha FROM conform_injuries)
WHERE fecha IS NOT NULL
