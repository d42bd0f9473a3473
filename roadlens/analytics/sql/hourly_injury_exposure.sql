-- uses: temporal_profile, assigned_persons
WITH week AS (
    SELECT lower(dayname(DATE '2022-01-03' + (n // 24)::INT)) AS dia_semana, n % 24 AS hora
    FROM range(168) AS hours(n)
), measured AS (
    SELECT *,
        (SELECT coalesce(sum(t.volumen_total), 0)::BIGINT FROM temporal_profile AS t
         WHERE t.dia_semana = w.dia_semana AND t.hora = w.hora) AS volumen_total,
        (SELECT count(*) FROM assigned_persons AS p
         WHERE lower(dayname(p.fecha)) = w.dia_semana AND p.hora = w.hora) AS injuries
    FROM week AS w
)
SELECT *,
    CASE WHEN volumen_total > 0 THEN 1e6 * injuries / volumen_total END AS injuries_per_million
FROM measured
