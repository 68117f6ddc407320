-- Every landed row with its unquoted fields and its file's header.
-- A comma separates fields only where an even number of quotes precedes it.
WITH pieces AS (
    SELECT row_id, unnest(string_split(row_text, ',')) AS piece,
           generate_subscripts(string_split(row_text, ','), 1) AS piece_no
    FROM landed_csv_rows
), quoting AS (
    SELECT *, coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER (
        PARTITION BY row_id ORDER BY piece_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS quotes_before
    FROM pieces
), numbered AS (
    SELECT *, sum(1 - quotes_before % 2) OVER (PARTITION BY row_id ORDER BY piece_no) AS field_no FROM quoting
), quoted AS (
    SELECT row_id, field_no, string_agg(piece, ',' ORDER BY piece_no) AS field FROM numbered GROUP BY ALL
), unquoted AS (
    SELECT row_id, list(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field) ORDER BY field_no) AS fields
    FROM quoted GROUP BY row_id
)
SELECT row_id, file_name, row_text, fields,
       list_transform(fields, lambda field: if(list_contains([
           '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
           '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'], field), NULL, field)) AS cells,
       first(fields) OVER file AS header, first(row_id) OVER file AS header_id,
       row_id <> header_id AND row_text <> '' AS is_record
FROM landed_csv_rows JOIN unquoted USING (row_id)
WINDOW file AS (PARTITION BY file_name ORDER BY row_id)
