-- uses: camera_priorities
WITH kept AS (
    SELECT cod_detector, velocidad_media, volumen_total, prioridad_radar AS earlier_priority
    FROM camera_priorities WHERE volumen_total >= 836344
), reassigned AS (
    SELECT DISTINCT ON (latitud, longitud) cod_detector, injuries
    FROM site_distances SEMI JOIN kept USING (cod_detector)
    WHERE metres <= 500
    ORDER BY metres, cod_detector
), measured AS (
    SELECT kept.*, coalesce(sum(injuries), 0)::BIGINT AS cantidad_siniestros
    FROM kept LEFT JOIN reassigned USING (cod_detector) GROUP BY ALL
), scored AS (
    SELECT *, volumen_total / max(volumen_total) OVER () AS v,
        velocidad_media / coalesce(nullif(max(velocidad_media) OVER (), 0), 1) AS s,
        cantidad_siniestros / coalesce(nullif(max(cantidad_siniestros) OVER (), 0), 1) AS c,
        cantidad_siniestros / (v + 0.001) AS raw,
        100 * (0.4e0 * s + 0.4e0 * c + 0.2e0 * v) AS score_radar
    FROM measured
), cuts AS (
    SELECT list(score_radar ORDER BY score_radar) AS scores,
        scores[1 + round((len(scores) - 1) * 0.50)::BIGINT] AS p50,
        scores[1 + round((len(scores) - 1) * 0.85)::BIGINT] AS p85
    FROM scored
)
SELECT cod_detector, velocidad_media, volumen_total, cantidad_siniestros,
    100 * v * s AS indice_eficiencia,
    100 * raw / coalesce(nullif(max(raw) OVER (), 0), 1) AS indice_riesgo, score_radar,
    CASE WHEN score_radar >= p85 THEN 'Prioridad Alta (Instalar)'
        WHEN score_radar >= p50 THEN 'Prioridad Media (Monitorear)'
        ELSE 'Prioridad Baja (Seguro)' END AS prioridad_radar,
    earlier_priority
FROM scored, cuts
