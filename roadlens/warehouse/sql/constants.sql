-- The null tokens, the pattern of white space at the ends of a text, and the Spanish months.
SELECT
    ['', 'N/A', ' N/A', 'NO', ' NO', 'SIN DATOS', ' SIN DATOS', 'SIN DATOS ', ' SIN DATOS ']
        AS null_words,
    '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$' AS edge_space,
    ['enero', 'febrero', 'marzo', 'abril', 'mayo', 'junio', 'julio', 'agosto', 'sep?tiembre',
     'octubre', 'noviembre', 'diciembre'] AS month_words
