-- uses: build_fact_injuries, build_dim_street
SELECT nombre, count(DISTINCT ubicacion) AS locations, sum(n)::BIGINT AS injuries,
    coalesce(sum(n) FILTER (tipo_resultado = 'HERIDO GRAVE'), 0)::BIGINT AS serious,
    coalesce(sum(n) FILTER (tipo_resultado LIKE 'FALLECIDO%'), 0)::BIGINT AS fatal,
    rank() OVER (ORDER BY sum(n) DESC) AS injury_rank
FROM (SELECT ubicacion_id, tipo_resultado, count(*) AS n FROM build_fact_injuries GROUP BY ALL)
JOIN build_dim_street ON ubicacion = ubicacion_id
GROUP BY nombre
