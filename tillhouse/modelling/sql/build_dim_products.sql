SELECT DISTINCT ON (product_id) * EXCLUDE (batch_no, line_id) FROM {{product_lines}} ORDER BY line_id
