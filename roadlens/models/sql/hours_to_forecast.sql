-- The rows of the speed forecast, with the detector's mean as the estimate to beat.
-- uses: detector_hours
SELECT cod_detector, hour_start, velocidad_media,
    avg(velocidad_media) FILTER (hour_start < '2022-12-01') OVER (PARTITION BY cod_detector) AS naive
FROM detector_hours
QUALIFY naive IS NOT NULL AND hour_start >= '2022-12-01'
