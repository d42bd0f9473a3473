-- uses: conform_sensor_feeds
SELECT periodo,
    count(DISTINCT archivo) FILTER (feed = 'speed') AS speed_files,
    count(DISTINCT archivo) FILTER (feed = 'counts') AS count_files,
    count(*) FILTER (feed = 'speed') AS speed_rows,
    count(*) FILTER (feed = 'counts') AS count_rows,
    periodo IS NOT NULL AND count(DISTINCT feed) = 2 AS paired
FROM conform_sensor_feeds
GROUP BY periodo
