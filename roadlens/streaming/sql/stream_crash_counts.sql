-- uses: assigned_persons
SELECT cod_detector, date_trunc('month', fecha)::DATE AS month_start,
    count(*) AS cantidad_siniestros, count(*) FILTER (tipo_resultado LIKE 'FALLECIDO%') AS fatal
FROM assigned_persons
GROUP BY ALL
