-- States the figures of relationships that have rows.
-- uses: build_dim_street, build_fact_readings, build_fact_injuries
-- uses: segment_analytics, temporal_profile
WITH parents AS (
    SELECT 'dim_ubicacion' AS parent_table, 'id' AS parent_column, id AS k FROM build_dim_location
    UNION ALL SELECT 'dim_fecha', 'id', id FROM build_dim_date
    UNION ALL SELECT 'dim_detector', 'id', id FROM build_dim_detector
    UNION ALL SELECT 'dim_detector', 'codigo', codigo FROM build_dim_detector
), children(child_table, child_column, parent_table, parent_column, k) AS (
    SELECT 'dim_calle', 'ubicacion', 'dim_ubicacion', 'id', ubicacion FROM build_dim_street
    UNION ALL SELECT 'fact_siniestros', 'ubicacion_id', 'dim_ubicacion', 'id', ubicacion_id
    FROM build_fact_injuries
    UNION ALL SELECT 'fact_siniestros', 'fecha_id', 'dim_fecha', 'id', fecha_id
    FROM build_fact_injuries
    UNION ALL SELECT 'fact_medicion', 'fecha_id', 'dim_fecha', 'id', fecha_id
    FROM build_fact_readings
    UNION ALL SELECT 'fact_medicion', 'detector_id', 'dim_detector', 'id', detector_id
    FROM build_fact_readings
    UNION ALL SELECT 'perfil_temporal', 'cod_detector', 'dim_detector', 'codigo', cod_detector
    FROM temporal_profile
    UNION ALL SELECT unnest(['tramos_analitica', 'puntos_criticos', 'recomendacion_radares']),
        'cod_detector', 'dim_detector', 'codigo', cod_detector
    FROM segment_analytics
), families AS (
    SELECT c.*, p.k IS NOT NULL AS has_parent, count(*) AS n
    FROM children AS c LEFT JOIN parents AS p USING (parent_table, parent_column, k)
    GROUP BY ALL
)
SELECT child_table, child_column, parent_table, sum(n)::BIGINT AS child_rows,
    coalesce(sum(n) FILTER (k IS NULL), 0)::BIGINT AS null_keys,
    coalesce(sum(n) FILTER (k IS NOT NULL AND NOT has_parent), 0)::BIGINT AS orphans,
    (SELECT count(*) FROM parents AS p
     WHERE p.parent_table = f.parent_table AND p.parent_column = f.parent_column)
        - count(*) FILTER (has_parent) AS unused_parents,
    coalesce(max(n) FILTER (has_parent), 0) AS max_children
FROM families AS f
GROUP BY child_table, child_column, parent_table, parent_column
