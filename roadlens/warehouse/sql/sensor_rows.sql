-- Both sensor feeds and the reissued counts, cleaned, with the clock cell as it was delivered.
-- uses: constants
WITH stacked AS (
    SELECT 'speed' AS feed, * FROM speed_readings
    UNION ALL BY NAME SELECT 'counts' AS feed, * FROM vehicle_counts
    UNION ALL BY NAME SELECT 'reissue' AS feed, * FROM count_reissues
), files AS (
    SELECT archivo,
        100 * coalesce(regexp_extract_all(archivo, '\d{4}')[-1]::BIGINT, 0)
            + list_position([regexp_matches(lower(archivo), word) FOR word IN month_words], true)
            AS periodo
    FROM (SELECT DISTINCT archivo FROM stacked), constants
), cleaned AS (
    SELECT feed, archivo, periodo, cod_detector, id_carril, s.hora AS clock_cell,
        CASE
            WHEN contains(s.fecha, '0000') THEN NULL
            WHEN s.fecha SIMILAR TO '\d{4}-\d\d?-\d\d?' THEN try_strptime(s.fecha, '%Y-%m-%d')
            WHEN s.fecha SIMILAR TO '\d\d?/\d\d?/\d{4}' THEN try_strptime(s.fecha, '%d/%m/%Y')
        END::DATE AS fecha,
        CASE
            WHEN split_part(s.hora, ':', 1) SIMILAR TO '[+-]?\d{1,9}'
                THEN split_part(s.hora, ':', 1)::BIGINT
            WHEN contains(s.hora, ':') THEN NULL
            ELSE 0
        END AS hora,
        CASE
            WHEN split_part(s.hora, ':', 2) SIMILAR TO '[+-]?\d{1,9}'
                THEN split_part(s.hora, ':', 2)::BIGINT
            WHEN contains(s.hora, ':') THEN NULL
            ELSE 0
        END AS minuto,
        if(list_contains(null_words, COLUMNS('^dsc_.*')), NULL, COLUMNS('^dsc_.*')) AS '\0',
        if(isfinite(latitud), latitud, NULL) AS latitud,
        if(isfinite(longitud), longitud, NULL) AS longitud,
        if(isfinite(velocidad), velocidad, NULL) AS velocidad,
        volume,
        if(isfinite(volumen_hora), volumen_hora, NULL) AS volumen_hora
    FROM stacked AS s JOIN files USING (archivo), constants
)
SELECT *,
    CASE WHEN hora BETWEEN 0 AND 23 AND minuto BETWEEN 0 AND 59
        THEN fecha + to_minutes(60 * hora + minuto) END AS reading_time
FROM cleaned
