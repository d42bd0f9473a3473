-- The counted persons within reach of a detector.
-- uses: closest_detectors
SELECT p.*, cod_detector
FROM counted_persons AS p JOIN closest_detectors USING (latitud, longitud)
WHERE metres <= 500
