-- uses: kept_speeds, kept_counts, feed_period_pairing
WITH lost AS (
    FROM kept_counts
    ANTI JOIN kept_speeds USING (periodo, fecha, hora, minuto, cod_detector, id_carril)
), counted AS (
    SELECT p.*,
        (SELECT count(*) FROM kept_speeds WHERE periodo IS NOT DISTINCT FROM p.periodo) AS speed_kept,
        (SELECT count(*) FROM kept_counts WHERE periodo IS NOT DISTINCT FROM p.periodo) AS counts_kept,
        (SELECT count(*) FROM lost WHERE periodo IS NOT DISTINCT FROM p.periodo) AS lost_counts,
        (SELECT sum(volume) FROM lost WHERE periodo IS NOT DISTINCT FROM p.periodo) AS vehicles
    FROM feed_period_pairing AS p
)
SELECT periodo, speed_rows, count_rows, speed_kept, counts_kept,
    counts_kept - lost_counts AS "matched", if(paired, speed_kept, 0) AS fact_rows, lost_counts,
    coalesce(vehicles, 0)::BIGINT AS lost_volume
FROM counted
