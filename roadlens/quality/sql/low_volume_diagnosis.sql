-- uses: segment_traffic, kept_counts
WITH measured AS (
    SELECT cod_detector, volumen_total, sum(volume)::BIGINT AS counted,
        count(DISTINCT (fecha, hora))
            FILTER (volume IS NOT NULL AND fecha IS NOT NULL AND hora IS NOT NULL) AS hours
    FROM segment_traffic LEFT JOIN kept_counts USING (cod_detector)
    GROUP BY ALL
), usual AS (
    SELECT list(hours ORDER BY hours)[1 + count(*) // 2] AS usual_hours FROM measured
)
SELECT cod_detector, volumen_total, coalesce(counted, 0) AS counted_volume, hours, usual_hours,
    counted / nullif(hours, 0) * usual_hours AS projected_volume,
    CASE WHEN counted IS NULL THEN 'no_counts'
        WHEN counted >= 836344 OR NOT EXISTS (
            FROM lane_readings AS r WHERE r.cod_detector = m.cod_detector AND volume IS NOT NULL
        ) THEN 'no_speeds'
        WHEN projected_volume >= 836344 THEN 'gaps'
        ELSE 'low_flow' END AS cause
FROM measured AS m, usual
WHERE volumen_total < 836344
