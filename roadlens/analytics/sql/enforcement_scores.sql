-- The exact part of the enforcement hours: their scores.
-- uses: detector_week_hours, segment_analytics
SELECT cod_detector, dia_semana, hora,
    40 * speed / coalesce(nullif(max(speed) OVER (), 0), 1)
        + 40 * cantidad_siniestros / coalesce(nullif(max(cantidad_siniestros) OVER (), 0), 1)
        + 20 * volume / coalesce(nullif(max(volume) OVER (), 0), 1) AS score_radar
FROM detector_week_hours JOIN segment_analytics USING (cod_detector)
