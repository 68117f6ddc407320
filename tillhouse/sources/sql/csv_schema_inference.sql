WITH finished AS (
    SELECT * FROM {{split_rows}} WHERE file_name LIKE '%.csv'
), names AS (
    SELECT file_name, generate_subscripts(header, 1)::INT AS field_no, unnest(header) AS column_name
    FROM finished WHERE row_id = header_id
), examined AS (
    SELECT names.*, row_id, cells[field_no] AS cell,
           regexp_full_match(cell, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AS is_number
    FROM names LEFT JOIN (FROM finished WHERE is_record AND len(fields) <= len(header)) USING (file_name)
)
SELECT file_name, field_no, column_name,
       CASE WHEN count(row_id) = 0 OR bool_or(NOT is_number) THEN 'string'
            WHEN bool_and(coalesce(regexp_full_match(cell, '[+-]?[0-9]{1,18}'), false)) THEN 'bigint'
            ELSE 'double' END AS inferred_type,
       count(row_id) - count(cell) AS missing_count,
       count(*) FILTER (is_number) AS number_count,
       count(*) FILTER (NOT is_number) AS text_count
FROM examined
GROUP BY file_name, field_no, column_name
