-- uses: ingest_sensor_csv
SELECT feed, archivo, count(*) AS row_count, count(DISTINCT cod_detector) AS detectors,
    min(parsed) AS first_date, max(parsed) AS last_date,
    coalesce(sum(if(feed = 'speed', velocidad, volume)), 0) AS measure_sum
FROM (
    SELECT *,
        CASE
            WHEN contains(fecha, '0000') THEN NULL
            WHEN fecha SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(fecha, '%Y-%m-%d')
            WHEN fecha SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(fecha, '%d/%m/%Y')
        END::DATE AS parsed
    FROM ingest_sensor_csv
)
GROUP BY feed, archivo
