-- uses: segment_analytics
WITH scored AS (
    SELECT *, 100 * (
        0.4e0 * (velocidad_media / coalesce(nullif(max(velocidad_media) OVER (), 0), 1))
        + 0.4e0 * (cantidad_siniestros / coalesce(nullif(max(cantidad_siniestros) OVER (), 0), 1))
        + 0.2e0 * (volumen_total / coalesce(nullif(max(volumen_total) OVER (), 0), 1))
    ) AS score_radar
    FROM segment_analytics
), cuts AS (
    SELECT list(score_radar ORDER BY score_radar) AS scores,
        scores[1 + round((len(scores) - 1) * 0.50)::BIGINT] AS p50,
        scores[1 + round((len(scores) - 1) * 0.85)::BIGINT] AS p85
    FROM scored
)
SELECT scored.*,
    CASE WHEN score_radar >= p85 THEN 'Prioridad Alta (Instalar)'
        WHEN score_radar >= p50 THEN 'Prioridad Media (Monitorear)'
        ELSE 'Prioridad Baja (Seguro)' END AS prioridad_radar,
    CASE WHEN score_radar >= p85 THEN 'Rojo' WHEN score_radar >= p50 THEN 'Amarillo'
        ELSE 'Gris' END AS color_radar_powerbi
FROM scored, cuts
