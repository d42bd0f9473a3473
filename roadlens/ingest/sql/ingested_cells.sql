-- Every declared cell of every data row, with what becomes of it.
-- uses: feed_file_inventory
SELECT file_path, line_no, feed, column_name, cells[column_no] AS cell,
    CASE
        WHEN cell IS NULL THEN 'absent'
        WHEN list_contains(null_words, cell) THEN 'null_tokens'
        WHEN kind = 'text'
            OR (kind = 'integer' AND cell SIMILAR TO ' *[+-]?\d+ *'
                AND try_cast(cell AS BIGINT) IS NOT NULL)
            OR (kind = 'decimal' AND cell SIMILAR TO ' *[+-]?(\d+\.?\d*|\.\d+) *'
                AND isfinite(try_cast(cell AS DOUBLE))) THEN 'kept'
        ELSE 'bad_numbers'
    END AS fate
FROM split_lines
JOIN feed_file_inventory USING (file_path)
JOIN declared_columns USING (folder)
LEFT JOIN conform_headers USING (file_path, column_name), constants
WHERE status = 'read' AND NOT is_header AND line_text <> ''
