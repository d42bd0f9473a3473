-- uses: reliable_segments
SELECT prioridad_radar, count(*) AS detectors,
    row_number() OVER (ORDER BY detectors DESC, prioridad_radar) AS position
FROM reliable_segments
GROUP BY prioridad_radar
