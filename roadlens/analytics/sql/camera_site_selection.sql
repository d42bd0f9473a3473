-- Goes through the candidates one by one, carrying the list of those chosen so far.
-- uses: camera_priorities, detector_distances
WITH RECURSIVE candidates AS (
    SELECT cod_detector, score_radar, prioridad_radar, list(cod_b) AS near,
        row_number() OVER (ORDER BY score_radar DESC, cod_detector) AS turn
    FROM camera_priorities JOIN detector_distances ON cod_a = cod_detector
    WHERE prioridad_radar <> 'Prioridad Baja (Seguro)' AND distance_m <= 1000
    GROUP BY cod_detector, score_radar, prioridad_radar
), walk AS (
    SELECT 0::BIGINT AS turn, []::BIGINT[] AS cameras
    UNION ALL
    SELECT c.turn, if(list_has_any(cameras, near), cameras, list_append(cameras, cod_detector))
    FROM walk JOIN candidates AS c ON c.turn = walk.turn + 1
)
SELECT cod_detector, score_radar, prioridad_radar, list_contains(cameras, cod_detector) AS chosen,
    [code FOR code IN cameras IF list_contains(near, code)][1] AS served_by
FROM candidates JOIN walk USING (turn)
