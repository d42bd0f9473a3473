-- Every data row as a map from column name to the text that is kept.
-- uses: ingested_cells
SELECT feed, string_split(file_path, '/')[-1] AS archivo,
    map(list(column_name), list(if(fate = 'kept', cell, NULL))) AS kept
FROM ingested_cells
GROUP BY feed, file_path, line_no
