-- Every crash position with its nearest detector, however far.
-- uses: site_distances
SELECT DISTINCT ON (latitud, longitud) * FROM site_distances ORDER BY metres, cod_detector
