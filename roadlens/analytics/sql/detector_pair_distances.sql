-- uses: detector_distances
SELECT * FROM detector_distances WHERE cod_a < cod_b AND distance_m <= 500
