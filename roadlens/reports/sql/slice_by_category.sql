-- uses: reliable_segments, temporal_profile
SELECT * FROM temporal_profile
SEMI JOIN (FROM reliable_segments WHERE prioridad_radar = 'Prioridad Alta (Instalar)')
    USING (cod_detector)
