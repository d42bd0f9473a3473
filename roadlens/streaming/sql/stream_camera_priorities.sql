-- Once everything has arrived, the stream's table is that of the batch job.
-- uses: camera_priorities
SELECT * FROM camera_priorities
