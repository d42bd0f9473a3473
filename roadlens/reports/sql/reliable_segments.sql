-- The segments that the reports show, with their camera priority.
-- uses: camera_priorities
SELECT * FROM camera_priorities WHERE volumen_total >= 836344
