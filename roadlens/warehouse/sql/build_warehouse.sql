-- uses: warehouse_cells
SELECT table_name,
    coalesce(count(column_name) // nullif(count(DISTINCT column_name), 0), 0) AS row_count,
    count(column_name) - count(cell) AS null_cells
FROM (
    SELECT unnest(['dim_fecha', 'dim_ubicacion', 'dim_calle', 'dim_detector', 'fact_medicion',
                   'fact_siniestros']) AS table_name
)
LEFT JOIN warehouse_cells USING (table_name)
GROUP BY table_name
