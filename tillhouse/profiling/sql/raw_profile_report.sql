WITH raw AS (
    SELECT * EXCLUDE (line_id, batch_no, received_at) FROM {{finite_lines}}
), figures AS (
    SELECT {'type': typeof(any_value(COLUMNS(*))), 'lines': count(1), 'filled': count(COLUMNS(*)),
            'different': count(DISTINCT COLUMNS(*)), 'negative': count(if(try_cast(COLUMNS(*) AS DOUBLE) < 0, 1, NULL))}
    FROM raw
)
SELECT column_name,
       CASE figure.type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE 'double' END AS data_type,
       figure.lines AS row_count, figure.filled AS non_null_count, figure.lines - figure.filled AS null_count,
       figure.different AS distinct_count, if(data_type = 'string', NULL, figure.negative) AS negative_count
FROM (UNPIVOT figures ON COLUMNS(*) INTO NAME column_name VALUE figure)
