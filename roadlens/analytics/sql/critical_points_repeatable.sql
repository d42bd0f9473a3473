-- Lloyd's iteration on one row that holds all points and the three centres as lists.
-- uses: segment_analytics
WITH RECURSIVE ordered AS (
    SELECT list([indice_riesgo, indice_eficiencia]
                ORDER BY indice_riesgo - indice_eficiencia, cod_detector) AS points
    FROM segment_analytics
), lloyd AS (
    SELECT 0 AS step, points, NULL::DOUBLE[][] AS joined,
        [points[1 + c * (len(points) - 1) // 2] FOR c IN range(3)] AS centres
    FROM ordered WHERE points IS NOT NULL
    UNION ALL
    SELECT step + 1, points, centres,
        [[coalesce(list_avg([p[axis] FOR p, i IN points IF members[i] = c]), centres[c][axis])
          FOR axis IN [1, 2]] FOR c IN [1, 2, 3]]
    FROM (
        SELECT *, [list_grade_up([list_distance(p, c) FOR c IN centres])[1] FOR p IN points] AS members
        FROM lloyd
        WHERE step < 300 AND joined IS DISTINCT FROM centres
    )
), ranked AS (
    SELECT s.*,
        list_position(
            list_grade_up([c[1] - c[2] FOR c IN centres]),
            list_grade_up([list_distance([indice_riesgo, indice_eficiencia], c) FOR c IN joined])[1]
        ) AS danger
    FROM segment_analytics AS s, (FROM lloyd ORDER BY step DESC LIMIT 1)
)
SELECT * EXCLUDE (danger),
    ['Seguro / Fluido', 'Precaución', 'Punto Crítico'][danger] AS categoria_peligrosidad,
    ['Verde', 'Amarillo', 'Rojo'][danger] AS color_sugerido_powerbi
FROM ranked
