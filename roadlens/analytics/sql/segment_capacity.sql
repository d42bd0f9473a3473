-- uses: lane_readings
WITH moving AS (
    FROM lane_readings WHERE cod_detector IS NOT NULL AND velocidad > 0 AND volumen_hora > 0
), limits AS (
    SELECT cod_detector,
        list(volumen_hora ORDER BY volumen_hora)[1 + round((count(*) - 1) * 0.99)::BIGINT]
            AS lane_capacity
    FROM moving GROUP BY cod_detector
)
SELECT cod_detector, lane_capacity, count(*) AS readings,
    avg(volumen_hora) / lane_capacity AS utilisation,
    CASE WHEN count(DISTINCT volumen_hora) > 1 THEN regr_intercept(velocidad, volumen_hora) END
        AS free_speed,
    free_speed + regr_slope(velocidad, volumen_hora) * lane_capacity AS capacity_speed
FROM moving JOIN limits USING (cod_detector)
WHERE volumen_hora <= lane_capacity
GROUP BY cod_detector, lane_capacity
