-- uses: conform_injuries
WITH pieces AS (
    SELECT x, y, row_no, row_count, lower(unnest(string_split(calle, ' / '))) AS piece
    FROM (
        SELECT *, row_number() OVER () AS row_no, count(*) OVER (PARTITION BY x, y) AS row_count
        FROM conform_injuries WHERE latitud IS NOT NULL
    )
), mentions AS (
    SELECT x, y, row_count, upper(regexp_replace(fragment, edge_space, '', 'g')) AS street,
        count(DISTINCT row_no) AS naming_rows
    FROM pieces, constants,
        unnest(string_split(regexp_replace(piece, ' esq. ', '|', 's'), '|')) AS cut(fragment)
    GROUP BY ALL
)
SELECT x, y, row_count, count(*) AS streets, max(naming_rows) / row_count AS top_street_share
FROM mentions
WHERE street <> '' AND street NOT SIMILAR TO '-?\d+\.?\d*'
GROUP BY x, y, row_count
HAVING streets >= 6 AND top_street_share < 0.5
