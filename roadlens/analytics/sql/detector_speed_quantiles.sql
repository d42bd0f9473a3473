-- uses: lane_readings
SELECT cod_detector, len(speeds) AS readings,
    speeds[1 + round((readings - 1) * 0.50)::BIGINT] AS speed_p50,
    speeds[1 + round((readings - 1) * 0.85)::BIGINT] AS speed_p85,
    speeds[-1] AS speed_max
FROM (
    SELECT cod_detector, list(velocidad ORDER BY velocidad) AS speeds FROM lane_readings
    WHERE cod_detector IS NOT NULL AND velocidad >= 0 GROUP BY cod_detector
)
