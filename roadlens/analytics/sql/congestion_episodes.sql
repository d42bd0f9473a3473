-- uses: detector_hours, detector_speed_quantiles
WITH congested AS (
    SELECT h.* FROM detector_hours AS h JOIN detector_speed_quantiles USING (cod_detector)
    WHERE velocidad_media < speed_p85 / 2
), starts AS (
    SELECT c.cod_detector, c.hour_start AS start_time
    FROM congested AS c
    ANTI JOIN congested AS p
        ON p.cod_detector = c.cod_detector AND p.hour_start = c.hour_start - INTERVAL 1 HOUR
)
SELECT c.cod_detector, start_time, count(*) AS hour_count, min(velocidad_media) AS min_speed,
    coalesce(sum(volume), 0)::BIGINT AS volumen_total
FROM congested AS c
ASOF JOIN starts AS s ON s.cod_detector = c.cod_detector AND hour_start >= start_time
GROUP BY ALL
