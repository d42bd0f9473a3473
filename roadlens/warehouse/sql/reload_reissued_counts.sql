-- uses: lane_readings
WITH reissued AS (
    SELECT DISTINCT archivo, periodo FROM sensor_rows WHERE feed = 'reissue'
), amended AS (
    SELECT DISTINCT ON (periodo, fecha, hora, minuto, cod_detector, id_carril) *
    FROM sensor_rows
    WHERE feed = 'reissue' OR (feed = 'counts' AND archivo NOT IN (SELECT archivo FROM reissued))
    ORDER BY volume NULLS LAST
), merged AS (
    SELECT periodo, cod_detector, count(*) AS readings, sum(volume) AS volume
    FROM kept_speeds
    LEFT JOIN amended USING (periodo, fecha, hora, minuto, cod_detector, id_carril)
    WHERE periodo IN (SELECT periodo FROM amended)
    GROUP BY ALL
), original AS (
    SELECT periodo, cod_detector, sum(volume) AS volume FROM lane_readings GROUP BY ALL
)
SELECT m.periodo, m.cod_detector,
    EXISTS (FROM reissued AS r WHERE r.periodo = m.periodo) AS reloaded, readings,
    coalesce(o.volume, 0)::BIGINT AS volume_before, coalesce(m.volume, 0)::BIGINT AS volume_after
FROM merged AS m
LEFT JOIN original AS o
    ON o.periodo = m.periodo AND o.cod_detector IS NOT DISTINCT FROM m.cod_detector
