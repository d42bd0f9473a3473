-- uses: segment_analytics, build_dim_date
WITH readings AS (
    SELECT cod_detector, id_carril, reading_time, min(volumen_hora) AS flow
    FROM conform_sensor_feeds
    WHERE feed = 'counts' AND volumen_hora >= 0 AND id_carril IS NOT NULL
        AND reading_time IS NOT NULL
    GROUP BY ALL
), lane_slots AS (
    SELECT cod_detector, id_carril, isodow(reading_time) > 5 AS weekend,
        hour(reading_time) AS hora, avg(flow) AS flow
    FROM readings
    GROUP BY ALL
), estimated AS (
    SELECT cod_detector, count(DISTINCT (weekend, hora)) AS slots,
        (5 * sum(flow) FILTER (NOT weekend) + 2 * sum(flow) FILTER (weekend)) / 7 AS a_day
    FROM lane_slots
    GROUP BY ALL
)
SELECT cod_detector, volumen_total, cantidad_siniestros, coalesce(slots, 0) AS slots_observed,
    CASE WHEN slots = 48 THEN a_day END AS daily_traffic,
    1e6 * cantidad_siniestros / (nullif(daily_traffic, 0) * (SELECT count(*) FROM build_dim_date))
        AS injuries_per_million
FROM segment_analytics LEFT JOIN estimated USING (cod_detector)
