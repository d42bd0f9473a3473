-- uses: conform_sensor_feeds, conform_injuries
WITH reported AS (
    SELECT feed, fecha, count(*) AS n FROM conform_sensor_feeds GROUP BY ALL
    UNION ALL SELECT 'injuries', fecha, count(*) FROM conform_injuries GROUP BY ALL
), months AS (
    SELECT date_trunc('month', fecha)::DATE AS month_start FROM reported WHERE fecha IS NOT NULL
    UNION SELECT make_date(2022, m, 1) FROM range(1, 13) AS year_months(m)
), calendar AS (
    SELECT feed, month_start, month_start + d::INT AS fecha
    FROM months, range(31) AS month_days(d), (VALUES ('speed'), ('counts'), ('injuries')) AS f(feed)
    WHERE month(fecha) = month(month_start)
), stretches AS (
    SELECT feed, month_start, sum(n) AS n, count(n) AS covered, count(*) - count(n) AS gap
    FROM (
        SELECT *, count(n) OVER (PARTITION BY feed, month_start ORDER BY fecha) AS stretch
        FROM calendar LEFT JOIN reported USING (feed, fecha)
    )
    GROUP BY feed, month_start, stretch
)
SELECT feed, month_start, coalesce(sum(n), 0)::BIGINT AS row_count,
    sum(covered)::BIGINT AS days_with_data, sum(gap)::BIGINT AS days_missing,
    max(gap) AS longest_gap_days
FROM stretches
GROUP BY ALL
