-- uses: reliable_segments
WITH extent AS (
    SELECT min(volumen_total) AS low,
        coalesce(nullif((max(volumen_total) - low) / 12, 0), 1) AS width
    FROM segment_analytics
), bars AS (
    SELECT least(floor((volumen_total - low) / width), 11)::BIGINT AS bin_no, low, width,
        count(DISTINCT cod_detector) AS detectors
    FROM reliable_segments, extent
    GROUP BY ALL
)
SELECT bin_no, low + bin_no * width AS bin_start, detectors,
    row_number() OVER (ORDER BY detectors DESC, bin_no) AS position
FROM bars
