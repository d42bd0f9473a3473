-- uses: lane_readings
SELECT periodo,
    if(row_number() OVER (ORDER BY periodo) <= count(*) OVER () // 2, 1, 2)::BIGINT AS run_no,
    count(*) AS readings, count(DISTINCT cod_detector) AS detectors,
    coalesce(avg(velocidad), 0) AS velocidad_media,
    coalesce(sum(volume), 0)::BIGINT AS volumen_total
FROM lane_readings
GROUP BY periodo
