-- Every cell of the six warehouse tables as text.
-- uses: build_dim_street, build_fact_readings, build_fact_injuries
SELECT 'dim_fecha' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM build_dim_date)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_ubicacion', * FROM (SELECT COLUMNS(*)::VARCHAR FROM build_dim_location)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_calle', * FROM (SELECT COLUMNS(*)::VARCHAR FROM build_dim_street)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'dim_detector', * FROM (SELECT COLUMNS(*)::VARCHAR FROM build_dim_detector)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'fact_medicion', * FROM (SELECT COLUMNS(*)::VARCHAR FROM build_fact_readings)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
UNION ALL SELECT 'fact_siniestros', * FROM (SELECT COLUMNS(*)::VARCHAR FROM build_fact_injuries)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
