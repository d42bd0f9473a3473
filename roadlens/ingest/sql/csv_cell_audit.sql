-- uses: ingested_cells
SELECT * FROM (SELECT file_path, column_name, fate FROM ingested_cells)
PIVOT (count(*) FOR fate IN ('absent', 'null_tokens', 'bad_numbers', 'kept'))
