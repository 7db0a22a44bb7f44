WITH lines AS (
    SELECT list_id, generate_subscripts(string_split(file_text, chr(10)), 1) AS line_number,
        unnest(string_split(file_text, chr(10))) AS line
    FROM symbol_lists
)
SELECT list_id, line_number::INT AS line_number, regexp_replace(line, '[ \t\r\f\v]+$', '') AS marketsymbol
FROM lines
WHERE marketsymbol != ''
