-- uses: temporal_profile
SELECT * FROM (SELECT hora, dia_semana, velocidad_media FROM temporal_profile)
PIVOT (
    avg(velocidad_media) FOR dia_semana
    IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday')
)
