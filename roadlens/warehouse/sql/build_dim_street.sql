-- uses: build_dim_location
WITH pieces AS (
    SELECT id, lower(unnest(string_split(descripcion, ' / '))) AS piece FROM build_dim_location
), fragments AS (
    SELECT id, unnest(string_split(regexp_replace(piece, ' esq. ', '|', 's'), '|')) AS fragment
    FROM pieces
), streets AS (
    SELECT DISTINCT id AS ubicacion, upper(regexp_replace(fragment, edge_space, '', 'g')) AS nombre
    FROM fragments, constants
)
SELECT row_number() OVER (ORDER BY ubicacion, nombre) AS id, ubicacion, nombre
FROM streets
WHERE nombre <> '' AND nombre NOT SIMILAR TO '-?\d+\.?\d*'
