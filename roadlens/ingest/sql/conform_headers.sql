-- uses: constants, split_lines, declared_columns
WITH header_cells AS (
    SELECT file_path, folder, generate_subscripts(cells, 1) AS column_no,
        regexp_replace(unnest(cells), '[\x{FEFF}\x{FFFD}]', '', 'g') AS cell
    FROM split_lines
    WHERE is_header AND file_path LIKE '%.csv' AND line_text <> '' AND line_text NOT LIKE 'PK%'
), named AS (
    SELECT file_path, folder, column_no,
        translate(lower(regexp_replace(cell, edge_space, '', 'g')), ' áéíóúñ', '_aeioun') AS plain,
        CASE
            WHEN folder <> 'lesionados_en_siniestros' THEN plain
            WHEN plain IN ('tipo_de_resultado', 'tipo_de_siniestro', 'tipo_de_vehiculo')
                THEN replace(plain, '_de_', '_')
            WHEN plain IN ('dia_de_la_semana', 'dida_de_la_semana') THEN 'dia_semana'
            WHEN plain = 'usa_cinturin' THEN 'usa_cinturon'
            ELSE plain
        END AS column_name
    FROM header_cells, constants
)
SELECT file_path, column_no, column_name, feed IS NOT NULL AS declared
FROM named LEFT JOIN declared_columns USING (folder, column_name)
