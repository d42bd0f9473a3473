-- uses: conform_headers
WITH vetted AS (
    SELECT file_path,
        CASE
            WHEN file_path NOT LIKE '%.csv' THEN 'not_csv'
            WHEN line_text LIKE 'PK%' THEN 'zip'
            WHEN line_text = '' OR file_path IN (
                SELECT file_path FROM conform_headers
                GROUP BY file_path, column_name HAVING count(*) > 1
            ) THEN 'bad_header'
            ELSE 'read'
        END AS status
    FROM split_lines WHERE is_header
)
SELECT file_path, status,
    count(*) FILTER (status = 'read' AND NOT is_header AND line_text <> '') AS data_rows
FROM vetted JOIN split_lines USING (file_path)
GROUP BY file_path, status
