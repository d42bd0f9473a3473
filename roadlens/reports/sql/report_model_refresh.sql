-- States the profile of tables that have rows.
-- uses: warehouse_cells, camera_priorities, temporal_profile
WITH cells AS (
    FROM warehouse_cells
    UNION ALL SELECT unnest(['tramos_analitica', 'puntos_criticos']), *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM segment_analytics)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'perfil_temporal', * FROM (SELECT COLUMNS(*)::VARCHAR FROM temporal_profile)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'recomendacion_radares', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM camera_priorities)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), imported AS (
    SELECT table_name, column_name,
        nullif(regexp_replace(regexp_replace(cell, edge_space, '', 'g'), '\p{Cc}', '', 'g'), '')
            AS cleaned,
        copies
    FROM (SELECT *, count(*) AS copies FROM cells GROUP BY ALL), constants
)
SELECT table_name, column_name, sum(copies)::BIGINT AS row_count,
    coalesce(sum(copies) FILTER (cleaned IS NULL), 0)::BIGINT AS null_count,
    CASE WHEN (table_name, column_name) = ('fact_medicion', 'hora')
        OR column_name SIMILAR TO
            'descripcion|nombre|avenida|sexo|dia_semana|(tipo|int_|usa_|prioridad_|color_).*'
        THEN coalesce(sum(copies * length(cleaned)), 0)::BIGINT END AS text_chars
FROM imported
GROUP BY table_name, column_name
