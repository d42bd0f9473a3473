-- uses: counted_persons
WITH RECURSIVE sites AS (
    SELECT row_number() OVER (ORDER BY x, y) AS site, x, y, count(*) AS injuries
    FROM counted_persons GROUP BY x, y
), near AS MATERIALIZED (
    SELECT a.site, b.site AS other, b.injuries, (a.x - b.x) ** 2 + (a.y - b.y) ** 2 AS squared
    FROM sites AS a JOIN sites AS b ON b.x BETWEEN a.x - 51 AND a.x + 51
    WHERE squared <= 50 * 50
), core AS (
    SELECT site FROM near GROUP BY site HAVING sum(injuries) >= 10
), near_core AS MATERIALIZED (
    FROM near WHERE other IN (FROM core)
), reach AS (
    SELECT site AS origin, site AS reached FROM near_core
    GROUP BY site HAVING min(other) = site
    UNION
    SELECT origin, other FROM reach JOIN near_core ON site = reached
), members AS (
    SELECT site, min(origin) AS hotspot
    FROM (SELECT DISTINCT ON (site) site, other FROM near_core ORDER BY squared, other)
    JOIN reach ON reached = other
    GROUP BY site
)
SELECT s.x, s.y, s.injuries, s.site IN (FROM core) AS is_core, h.x AS hotspot_x, h.y AS hotspot_y,
    if(hotspot IS NULL, NULL, sum(s.injuries) OVER (PARTITION BY hotspot))::BIGINT
        AS hotspot_injuries
FROM sites AS s
LEFT JOIN members AS m ON m.site = s.site
LEFT JOIN sites AS h ON h.site = hotspot
