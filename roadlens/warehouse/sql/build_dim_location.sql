-- uses: described_places
SELECT row_number() OVER (ORDER BY descripcion, latitud NULLS FIRST, longitud NULLS FIRST) AS id, *
FROM (
    SELECT coalesce(string_agg(part, ' / ' ORDER BY part), '') AS descripcion, latitud, longitud,
        if(bool_or(kind = 'avenida'), 'avenida', 'calle_siniestro') AS tipo
    FROM described_places
    GROUP BY latitud, longitud
)
