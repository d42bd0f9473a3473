-- Every archived line with its cells. A byte order mark is not part of the first.
SELECT *, regexp_extract(file_path, '(.*)/', 1) AS folder,
    line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
    [if(cell LIKE '"%"', replace(cell[2:-2], '""', '"'), cell)
     FOR cell IN regexp_extract_all(ltrim(line_text, chr(65279)) || ',',
                                    '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
FROM feed_lines
